"""Strict parsing of the JSON memo field on ledger events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "tallydesk:end-of-memo"


def parse_memo(raw_json: Column | str) -> Column:
    """Parse a memo for :func:`memo_object`. Parsing is expensive, so evaluate it once per row.

    ``from_json`` ignores trailing content after the first value. To detect it, the memo is wrapped
    in an array with a sentinel element, which is only reached if the memo terminates correctly.
    """
    wrapped = F.concat(F.lit("["), raw_json, F.lit(f',{{"{_SENTINEL_KEY}":null}}]'))
    return F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)


def memo_object(parsed: Column) -> Column:
    """Return the memo as a string map, or null unless it is a single well-formed JSON object."""
    is_well_formed = (F.size(parsed) == 2) & F.map_contains_key(
        F.get(parsed, 1), _SENTINEL_KEY
    )
    return F.when(is_well_formed, F.get(parsed, 0))


def memo_value(memo: Column, key: Column | str) -> Column:
    """Return the last value for ``key``. With duplicate keys, a map lookup returns the first."""
    reverse_position = F.array_position(F.reverse(F.map_keys(memo)), key).cast("int")
    return F.get(F.map_values(memo), F.size(memo) - reverse_position)


def memo_number(memo: Column, raw_json: Column | str, key: str) -> Column:
    """Return the value for ``key`` if it is a JSON number, otherwise null.

    ``memo`` stores every value as a string, so the original type is read from ``raw_json``.
    """
    variant = F.from_json(raw_json, f"`{key}` variant", _STRICT_JSON)[key]
    return F.when(
        F.schema_of_variant(variant) != "STRING",
        memo_value(memo, key).try_cast("double"),
    )
