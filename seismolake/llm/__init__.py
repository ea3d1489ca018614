"""Text corpus preprocessing for language model training: filtering, deduplication and encoding.

Nothing else in the library depends on this subpackage.
"""
