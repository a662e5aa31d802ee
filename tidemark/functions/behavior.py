"""Column expressions that parse raw behaviour-log lines.

A line is ``user_id,item_id,category_id,behavior,ts`` with ``ts`` in epoch
seconds. It is valid when it splits on ``,`` into exactly five fields and the
fifth is ASCII digits with an optional leading ``-`` and nothing else. Fields
are kept verbatim (no trimming, case kept).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Field names of a behaviour line, in order.
BEHAVIOR_FIELDS = ("user_id", "item_id", "category_id", "behavior", "ts")

# Digits with an optional sign, anchored at the true end of the text so that a
# trailing carriage return or newline does not pass.
_EPOCH_SECONDS = r"^-?[0-9]+\z"

# Four fields of any text, then epoch seconds.
_VALID_LINE = r"^(?:[^,]*+,){4}-?[0-9]+\z"

# Largest magnitude of epoch seconds a microsecond timestamp can hold.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def split_fields(line: Column) -> Column:
    """All comma-separated fields of ``line``, empty ones included."""
    return F.split(line, ",", -1)


def epoch_seconds_text_ok(text: Column) -> Column:
    return F.coalesce(text.rlike(_EPOCH_SECONDS), F.lit(False))


def _seconds_fit(text: Column) -> Column:
    return F.coalesce(text.try_cast("long").between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.lit(False))


def parse_behavior_line(line: Column) -> Column:
    """A struct of the five typed fields plus ``valid`` (boolean, never null).

    ``ts`` is a timestamp; invalid lines have null fields. Fields are found by
    their commas, as Spark would split the line anew for each use of an array.
    """
    seconds = F.substring_index(line, ",", -1)
    valid = F.coalesce(line.rlike(_VALID_LINE), F.lit(False)) & _seconds_fit(seconds)

    def field(i: int) -> Column:
        return F.when(valid, F.substring_index(F.substring_index(line, ",", i + 1), ",", -1))

    return F.struct(
        field(0).alias("user_id"),
        field(1).alias("item_id"),
        field(2).alias("category_id"),
        field(3).alias("behavior"),
        F.when(valid, F.timestamp_seconds(seconds.try_cast("long"))).alias("ts"),
        valid.alias("valid"),
    )


def reject_reason(line: Column) -> Column:
    """Why a line does not parse (null when it does)."""
    parts = split_fields(line)
    return (F.when(line.isNull(), "null line")
            .when(line == "", "empty line")
            .when(F.size(parts) != 5, F.concat(F.lit("expected 5 fields, got "), F.size(parts).cast("string")))
            .when(~epoch_seconds_text_ok(F.get(parts, 4)), "fifth field is not epoch seconds")
            .when(~_seconds_fit(F.get(parts, 4)), "epoch seconds out of range"))
