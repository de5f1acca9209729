"""Raw lines into trips. All lines are made up, and many are deliberately corrupted."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

import duckdb

from farelane.sources.raw_lines import load_lines, raw_lines_to_trips_job, read_loaded_lines, read_raw_lines, trips_from_lines
from farelane.sources.tables import TEXT_SCHEMAS, parsed_schema
from tests.trip_files import write_month, yellow

NAMES = TEXT_SCHEMAS["yellow"].fieldNames()


def _fields(text):
    """The values of a line; None for a line with a stray quote."""
    fields, position = [], 0
    pattern = re.compile(r' *"((?:[^"]|"")*)" *(?=,|$)|([^",]*)(?=,|$)')
    while True:
        match = pattern.match(text, position)
        if not match:
            return None
        fields.append(match[1].replace('""', '"') if match[1] is not None else match[2])
        position = match.end()
        if position == len(text):
            return fields
        position += 1


def _value(text, kind):
    text = text.strip(" ")
    if text in ("", "NA"):
        return None
    if kind == "timestamp_ntz":
        if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            raise ValueError(text)
        return dt.datetime.fromisoformat(text)
    if kind == "string":
        return text
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        raise ValueError(text)
    if kind == "double":
        if float(text) in (float("inf"), -float("inf")):
            raise ValueError(text)
        return float(text)
    whole, _, rest = text.partition(".")
    if rest.strip("0") or not -(2**63) <= int(whole) < 2**63:
        raise ValueError(text)
    return int(whole)


def _expected(text):
    line = text.removesuffix("\r")
    if not line.strip(" ") or line == ",".join(NAMES):
        return None
    fields = _fields(line)
    try:
        if fields is None or len(fields) != len(NAMES):
            raise ValueError(line)
        return (*(_value(x, f.dataType.simpleString()) for x, f in zip(fields, parsed_schema("yellow").fields)), None)
    except ValueError:
        return (*[None] * len(NAMES), text)


def test_lines_match_their_rules(spark):
    sound = yellow("2020-01-01 00:00:00", store_and_fwd_flag="N", trip_distance="1.5", PULocationID="7")
    flags = ['"N"', ' " N , x " ', '"a""b"', '"a"b', 'a"b', '"', '""', '"""', '"a"",b"', "NA", '"NA"', "é\u0001", '"a" "b"']
    numbers = ["1.0", "1.5", "-3", "+3", "1e3", "9223372036854775807", "9223372036854775808", " 4 ", "4.", ".5", "1,5", "x", "NA"]
    lines = [sound, f"{sound}\r", "", "  ", "\r", ",".join(NAMES), f"{','.join(NAMES)}\r", sound[:40], f"{sound},", sound + sound, ","]
    lines += [sound.replace(",N,", f",{flag},") for flag in flags]
    lines += [sound.replace(",7,", f",{number},") for number in numbers] + [sound.replace("1.5", number) for number in numbers + ["9" * 400]]
    lines += [sound.replace("2020-01-01 00:00:00", time) for time in ("2020-02-30 00:00:00", "2020-1-1 00:00:00", "", "NA", '"2020-02-29 10:00:00"')]
    lines += ['"' * 9_001, '"' + '""' * 30_000 + '"']
    frame = spark.createDataFrame([("f", n, text) for n, text in enumerate(lines)], "source_file string, line bigint, text string")
    found = {row["line"]: tuple(row)[2:] for row in trips_from_lines(frame).collect()}
    assert found == {n: row for n, text in enumerate(lines) if (row := _expected(text)) is not None}


def test_one_bad_line_leaves_the_others(spark, scratch):
    folder = os.path.join(scratch, f"lines-{uuid.uuid4().hex[:8]}")
    path = write_month(folder, 1, [yellow("2019-01-01 00:00:00"), "1,cut sh", yellow("2019-01-02 00:00:00")])
    load_lines(read_raw_lines(spark, [path]), f"{folder}/out")
    assert read_loaded_lines(spark, f"{folder}/out", broken=False).count() == 2
    broken = read_loaded_lines(spark, f"{folder}/out", broken=True).select("source_file", "line", "broken_text")
    assert [tuple(row) for row in broken.collect()] == [("yellow_tripdata_2019-01.csv.gz", 3, "1,cut sh")]


def test_stored_lines_match_their_rules(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = duckdb.sql(f"SELECT source_file, line, text FROM '{folder}/trip_lines.parquet'").fetchall()
        expected = sorted(((file, line, *row) for file, line, text in rows if (row := _expected(text)) is not None), key=str)
        assert sorted((tuple(row) for row in raw_lines_to_trips_job(spark, folder).collect()), key=str) == expected
