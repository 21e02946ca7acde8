"""Parse trade fields from free-text broker confirmations using declarative layouts."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.text import SPACE_CLASS, WORD_CLASS, is_blank, strip_whitespace
from tallydesk.operators.rows import with_column_evaluated_once

# Regex pattern for each layout placeholder.
FIELD_PATTERNS = {
    "broker": f"[{WORD_CLASS}{SPACE_CLASS}]+",
    "client": "CL-[0-9]+",
    "side": "BUY|SELL",
    "qty": "[0-9.]+",
    "symbol": f"[{WORD_CLASS}-]+",
    "price": "[0-9.]+",
    "date": "[0-9-]+",
    "ref": f"[{WORD_CLASS}-]+",
}

CONFIRMATION_FIELDS = (
    "broker",
    "client_id",
    "side",
    "quantity",
    "symbol",
    "price_usd",
    "settle_date",
    "settlement_ref",
)

_PLACEHOLDER = re.compile(r"\{(" + "|".join(FIELD_PATTERNS) + r")\}")
_NO_MATCH = (
    "CAST(NULL AS STRUCT<number: BIGINT, confidence: DOUBLE, fields: ARRAY<STRING>>)"
)


@dataclass(frozen=True)
class Layout:
    """A text template for one confirmation format, with a ``{placeholder}`` for each field."""

    number: int
    text: str
    confidence: float = 0.97

    @property
    def is_usable(self) -> bool:
        """Whether every placeholder occurs exactly once."""
        return sorted(_PLACEHOLDER.findall(self.text)) == sorted(FIELD_PATTERNS)

    def match(self, line: Column) -> Column:
        """Return the layout number, confidence and fields on a prefix match, otherwise null."""
        parts = _PLACEHOLDER.split(self.text)
        placeholders = parts[1::2]
        parts[::2] = map(re.escape, parts[::2])
        parts[1::2] = (f"({FIELD_PATTERNS[name]})" for name in placeholders)
        pattern = r"(?s)\A" + "".join(parts)
        # One ``regexp_replace`` captures all eight fields; ``regexp_extract`` would run per field.
        # No field can contain the separator.
        replacement = ";".join(
            f"${placeholders.index(name) + 1}" for name in FIELD_PATTERNS
        )
        parsed = F.struct(
            F.lit(self.number).cast("long").alias("number"),
            F.lit(float(self.confidence)).alias("confidence"),
            F.split(F.regexp_replace(line, pattern + ".*", replacement), ";").alias(
                "fields"
            ),
        )
        return F.when(line.rlike(pattern), parsed)


# The three confirmation formats that the desk's brokers send, in the order they are tried.
DEFAULT_LAYOUTS = (
    Layout(
        1,
        "CONFIRM {broker}: client {client} {side} {qty} units {symbol} @ {price} USD "
        "settle {date} ref#{ref}",
    ),
    Layout(
        2,
        "{broker} TRADE CONF - {symbol} {side} qty={qty} px={price} settlement_date={date} "
        "client_id={client} ref={ref}",
    ),
    Layout(
        3,
        "Trade advice: {side} order for {client}, {symbol}, quantity {qty}, price {price}, "
        "broker {broker}, ref {ref}, settles {date}",
    ),
)


def load_layouts(table: DataFrame) -> tuple[list[Layout], list[Layout]]:
    """Load the manually maintained layouts as ``(usable, unusable)``, each sorted by number."""
    rows = sorted(table.select("layout_no", "layout_text", "confidence").collect())
    layouts = [Layout(*row) for row in rows]
    return [x for x in layouts if x.is_usable], [x for x in layouts if not x.is_usable]


def extract_confirmations(
    lines: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS
) -> DataFrame:
    """Drop blank lines and parse the rest using :func:`with_confirmation`."""
    return with_confirmation(lines.filter(~is_blank("line_text")), layouts)


def with_confirmation(
    lines: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS
) -> DataFrame:
    """Add the fields of the first layout that matches each ``line_text``.

    An unmatched line has a null ``layout_no``, null fields and confidence 0. Malformed numbers
    become null and dates remain strings; validation is left to the data quality checks.
    """
    trimmed = lines.withColumn("_line", strip_whitespace("line_text"))
    matches = [layout.match(F.col("_line")) for layout in layouts]
    matched = with_column_evaluated_once(
        trimmed, "_match", F.coalesce(*matches, F.expr(_NO_MATCH))
    )
    fields = {
        name: F.expr(f"_match.fields[{i}]")
        for i, name in enumerate(CONFIRMATION_FIELDS)
    }
    return matched.withColumns(
        {
            "layout_no": F.col("_match.number"),
            "extraction_confidence": F.coalesce("_match.confidence", F.lit(0.0)),
            **fields,
            "broker": strip_whitespace(fields["broker"]),
            "quantity": fields["quantity"].try_cast("double"),
            "price_usd": fields["price_usd"].try_cast("double"),
        }
    ).drop("_line", "_match")
