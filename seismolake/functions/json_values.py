"""Parse JSON text as VARIANT and coerce its values to the feed's declared types.

Each ``get_*`` function takes a variant and a JSON path, and returns null if the value is missing,
null or cannot be coerced. Key matching is exact and case-sensitive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seismolake.functions.sql_text import quote_literal

END_SENTINEL = "end-of-json-text"
_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Literals that the JVM parses as a double but are not valid JSON numbers: 1d, 2f, 0x1p3.
_JVM_ONLY_NUMBER_PATTERN = r"[\d.][dDfFxX]"
# Spark's parser rejects strings with more characters than this, and values over 128 MiB.
_MAX_SAFE_JSON_BYTES = 20_000_000
# It also rejects nesting that reaches this depth, and numbers and keys over these lengths.
_JSON_DEPTH_LIMIT = 1000
_LONGEST_NUMBER, _LONGEST_KEY = 1000, 50_000

# Patterns for the compact JSON that Spark produces when serializing a VARIANT.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LENIENT_STRING_PATTERN = f"{_STRING_PATTERN}?"
_NULL_MEMBERS_PATTERN = (
    rf"""\G((?:[^",]++|,?{_STRING_PATTERN}(?!:null)|,(?!"))*+)"""
    rf"(?:(?:,{_STRING_PATTERN}:null)++|(?:{_STRING_PATTERN}:null,?)++)"
)
_JSON_TOKEN_PATTERN = rf'{_STRING_PATTERN}|-?\d[\d.E-]*|[^"\d-]+'
_FLOAT_SUFFIX_PATTERN = r"\d(?:\.0|E-?\d+)"


def parse_json_sql(column: str, data_type: str = "variant") -> str:
    """Return the SQL expression for :func:`parse_json`, for use in views."""
    # Spark stops after the first value and would parse '404 Not Found' as a number. With the text
    # wrapped in an array, the sentinel is the second element only if the text is exactly one value.
    return f"""
        transform(
            array(try_parse_json(concat('[', {column}, ',"{END_SENTINEL}"]'))),
            wrapped -> CASE WHEN try_variant_get(wrapped, '$[1]', 'string') = '{END_SENTINEL}'
                THEN try_variant_get(wrapped, '$[0]', {quote_literal(data_type)}) END
        )[0]
    """


def parse_json(column: str, data_type: str = "variant") -> Column:
    """Parse a string column as JSON, returning null unless it holds exactly one valid value."""
    return F.expr(parse_json_sql(column, data_type))


def parse_object_sql(column: str, data_type: str) -> str:
    """Like :func:`parse_json_sql` for a struct, but twice as fast when the text matches its schema.

    Matching text is parsed directly into the struct; the rest falls back to VARIANT and its casts.
    The struct needs a boolean field named :data:`END_SENTINEL`, which is used to read the sentinel.
    """
    wrapper_schema = f"struct<found: array<{data_type}>, misfit: string>"
    return f"""
        transform(
            array(from_json(
                concat('{{"found":[', {column}, ',{{"{END_SENTINEL}":true}}]}}'), {quote_literal(wrapper_schema)},
                map('columnNameOfCorruptRecord', 'misfit', 'allowSingleQuotes', 'false',
                    'allowNonNumericNumbers', 'false'))),
            framed -> if(framed.misfit IS NULL AND get(framed.found, 1).`{END_SENTINEL}`,
                framed.found[0], {parse_json_sql(column, data_type)})
        )[0]
    """


def to_json(value: Column | str) -> Column:
    """Serialize a value to compact JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def may_exceed_parser_limits(column: str) -> Column:
    """Check whether parser limits might make :func:`parse_json` return null for valid JSON."""
    size = F.octet_length(column)
    without_strings = F.regexp_replace(column, _LENIENT_STRING_PATTERN, " ")
    keys = F.regexp_extract_all(
        column, F.lit(rf"({_STRING_PATTERN})\s*:|{_LENIENT_STRING_PATTERN}")
    )
    has_oversized_element = (
        _exceeds_depth_limit(without_strings)
        | without_strings.rlike(rf"(?<![\d.eE+-])[\d.eE+-]{{{_LONGEST_NUMBER + 1}}}")
        | F.exists(keys, lambda key: F.length(key) > _LONGEST_KEY)
    )
    return (size > _MAX_SAFE_JSON_BYTES) | (
        size > _LONGEST_NUMBER
    ) & has_oversized_element


def _exceeds_depth_limit(without_strings: Column) -> Column:
    brackets = F.regexp_extract_all(without_strings, F.lit(r"[\[\]{}]"), 0)

    def update_depth(depth: Column, bracket: Column) -> Column:
        step = (
            F.when(depth == _JSON_DEPTH_LIMIT, 0)
            .when(bracket.isin("[", "{"), 1)
            .otherwise(-1)
        )
        return depth + step

    return F.aggregate(brackets, F.lit(0), update_depth) == _JSON_DEPTH_LIMIT


def canonicalize_json(serialized: Column) -> Column:
    """Canonicalize a serialized VARIANT so that strings match exactly when the values are equal.

    Serialization has already sorted the keys and normalized whitespace and escapes. This also drops
    null members and normalizes numbers written in scientific notation.
    """
    text = F.regexp_replace(serialized, _NULL_MEMBERS_PATTERN, "$1")
    tokens = F.regexp_extract_all(text, F.lit(_JSON_TOKEN_PATTERN), 0)
    normalized = F.array_join(F.transform(tokens, _normalize_number), "")
    return F.when(
        serialized.rlike(rf"{_FLOAT_SUFFIX_PATTERN}[,\]}}]"), normalized
    ).otherwise(text)


def _normalize_number(token: Column) -> Column:
    decimals = (token.try_cast(f"decimal(38, {scale})") for scale in (0, 18, 37))
    lossless_forms = (
        F.when(
            value.cast("double") == token.try_cast("double"),
            F.to_json(value.cast("variant")),
        )
        for value in decimals
    )
    is_float = token.rlike(rf"^[-\d.]*{_FLOAT_SUFFIX_PATTERN}$")
    return F.coalesce(F.when(is_float, F.coalesce(*lossless_forms)), token)


def is_present(value: Column, path: str) -> Column:
    return F.isnotnull(F.try_variant_get(value, path, "string"))


def is_object(value: Column, path: str = "$") -> Column:
    # Casting to a struct checks the type without copying the content.
    return F.isnotnull(F.try_variant_get(value, path, "struct<_: boolean>"))


def is_array(value: Column, path: str = "$") -> Column:
    return F.isnotnull(F.try_variant_get(value, path, "array<array<boolean>>"))


def is_text(value: Column, path: str) -> Column:
    return F.isnotnull(get_string(value, path))


def is_integer(value: Column, path: str) -> Column:
    """Check for a number, a boolean or an integer string, even one that overflows 64 bits."""
    data_type = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    is_numeric = data_type.rlike("^(DECIMAL|DOUBLE)") | F.try_variant_get(
        value, path, "string"
    ).rlike(_INTEGER_PATTERN)
    return F.isnotnull(get_integer(value, path)) | is_numeric.eqNullSafe(True)


def is_floats(value: Column, path: str) -> Column:
    """Check for a possibly empty array of only finite numbers, booleans and numeric strings."""
    numbers = F.try_variant_get(value, path, "array<double>")
    text = F.try_variant_get(value, path, "string")
    # arrays_overlap returns false, rather than null, only if the array has no null elements.
    has_non_finite = F.arrays_overlap(
        numbers, F.expr("array(double('nan'), double('inf'), double('-inf'))")
    )
    return (has_non_finite | text.rlike(_JVM_ONLY_NUMBER_PATTERN)).eqNullSafe(False)


def get_string(value: Column, path: str) -> Column:
    """Extract a string, casting numbers and booleans to text."""
    is_nested = is_object(value, path) | is_array(value, path)
    return F.when(~is_nested, F.try_variant_get(value, path, "string"))


def get_integer(value: Column, path: str) -> Column:
    """Extract a bigint from a number (truncated), a boolean (1 or 0) or an integer string."""
    return F.try_variant_get(value, path, "bigint")


def get_number(value: Column, path: str) -> Column:
    """Extract a double from a number or a numeric string."""
    text = F.try_variant_get(value, path, "string")
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def get_exact_integer(value: Column, path: str) -> Column:
    """Extract a whole number, quoted or not. Unlike :func:`get_integer`, this never truncates."""
    number = get_number(value, path)
    return F.when(
        number % 1 == 0, F.coalesce(get_integer(value, path), number.try_cast("bigint"))
    )


def get_object(value: Column, path: str) -> Column:
    return F.when(is_object(value, path), F.try_variant_get(value, path, "variant"))


def json_kind(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    data_type = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), "null")
        .when(is_object(value), "object")
        .when(is_array(value), "array")
        .when(data_type == "STRING", "string")
        .when(data_type == "BOOLEAN", "boolean")
        .otherwise("number")
    )
