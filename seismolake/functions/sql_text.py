"""Quoting helpers for the few statements that have to be written as raw SQL."""

import re

# Spark expands ``${name}`` even inside a quoted identifier, where it cannot be escaped. SQL with
# identifiers taken from the data must be parsed with this setting. Views retain the setting.
NO_SUBSTITUTION = {"spark.sql.variable.substitute": "false"}


def quote_literal(value: str) -> str:
    """Quote a string literal. Also escapes ``$``, since Spark expands ``${name}`` in literals."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def quote_identifier(*parts: str) -> str:
    """Quote each part of an identifier with backticks and join the parts with dots."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
