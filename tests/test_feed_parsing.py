"""CSV field splitting and value parsing against plain Python versions on random text."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from shelfwise.functions.columns import parse_decimal, parse_flag, parse_integer
from shelfwise.sources.feeds import clean_line, split_fields


def python_split(line: str) -> list[str]:
    """Quote state machine: commas split outside quotes, quotes are dropped."""
    fields, current, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
        elif ch == "," and not inside:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def test_split_matches_state_machine(spark):
    rng = random.Random(20240105)
    alphabet = ['"', ",", " ", "a", "b", "1", ".", "-"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    lines += ["", ",", '"', '""', 'a,"b,c', 'x' * 5000 + ',"' * 700]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == python_split(line), line


def test_clean_line_drops_bom_and_carriage_return(spark):
    # Made-up header lines as a spreadsheet export writes them.
    rows = [("\ufeffcal_dt,store_key\r",), ("a,b\r",), ("a,b",), ("\r",)]
    got = [r[0] for r in spark.createDataFrame(rows, "line string")
           .select(clean_line(F.col("line"))).collect()]
    assert got == ["cal_dt,store_key", "a,b", "a,b", ""]


def python_decimal(text: str):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None
    try:
        value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 16 else None


def test_parsers_match_python(spark):
    rng = random.Random(7)
    samples = ["1", "-2", "+3", "1.005", "2.675", "-0.125", ".5", "5.", "1,5", "abc", "N/A",
               "#VALUE!", "∞", "1e5", " 7", "", "00012", "12345678901234567.99"]
    samples += [f"{rng.uniform(-1e6, 1e6):.{rng.randint(0, 5)}f}" for _ in range(500)]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = df.select("v", parse_decimal("v").alias("d"), parse_integer("v").alias("i")).collect()
    for row in got:
        assert row["d"] == python_decimal(row["v"]), row["v"]
        want_int = int(row["v"]) if row["v"] and row["v"].lstrip("+-").isdigit() and \
            row["v"][0] in "+-0123456789" else None
        assert row["i"] == want_int, row["v"]
    flags = spark.createDataFrame([(s,) for s in ["1", "TRUE", "t", "Yes", "y", "0", "false",
                                                  "F", "no", "N", "maybe", None]], "v string")
    assert [r[0] for r in flags.select(parse_flag("v")).collect()] == [
        True, True, True, True, True, False, False, False, False, False, None, None]
