"""Row ids, dump-line parsing and case folding on made-up rows."""

from __future__ import annotations

import hashlib

from tidewatch.functions.casefold import fold_case, simple_fold
from tidewatch.functions.rowid import content_id, hour_scoped_id
from tidewatch.operators.keywords import KeywordMatcher, report_company_filter
from tidewatch.sources.dumps import parse_lines


def test_content_ids_match_hashlib(spark):
    rows = [("en", "Apple", 30, 0), ("en", "Amazon", 10, 0), (None, "Google", 5, 0), ("fr", "Café_Apple", 3, 0)]
    df = spark.createDataFrame(rows, "project string, symbol string, views long, size long")
    got = [r[0] for r in df.select(content_id()).collect()]
    want = [hashlib.sha256(f"{p if p is not None else 'nan'}|{s}|{v}|{z}".encode()).hexdigest()
            for p, s, v, z in rows]
    assert got == want
    assert got[0] == "d49e3730c242170940cd9fa0415c1c8c16667e65afaff3096c283d9a331bbdd0"
    assert got[2] == "c91781f61c3560a2cd1b5b81fdadf7b7313bf6994f9cd9aee010d6853dabddd5"


def test_hour_scoped_id(spark):
    df = spark.createDataFrame([("pageviews-20251210-160000.gz", "en", "Amazon", 10, 0)],
                               "source_file_name string, project string, symbol string, views long, size long")
    assert df.select(hour_scoped_id()).first()[0] == \
        "00cd0127e5bc48a444aa5bf79bf70cb109669097ee12e1f67da1be265f206394"


def test_line_classification(spark):
    lines = ['en "Apple"_song 2 0', "nan Google 5 0", "en  6 0", "en Short 7", "en Long 8 0 9", "en Bad x 0",
             "", "en Apple 5 0\r", " en Apple 5 0", "en Apple\t5 0", "en Big 3000000000 99999999999",
             "en Over 99999999999999999999 0", "en Neg -4 007", "en Plus +4 0", "en Dec 5.0 0"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_no long, line string")
    got = {r["line_no"]: r for r in parse_lines(df).collect()}
    status = [got[i]["status"] for i in range(len(lines))]
    assert status == ["valid", "valid", "valid", "field_count", "field_count", "bad_number", "blank",
                      "bad_number", "field_count", "field_count", "valid", "bad_number", "valid",
                      "bad_number", "bad_number"]
    assert got[0]["symbol"] == '"Apple"_song'
    assert got[1]["project"] == "nan"
    assert got[2]["symbol"] is None
    assert (got[10]["views"], got[10]["size"]) == (3000000000, 99999999999)
    assert (got[12]["views"], got[12]["size"]) == (-4, 7)


def test_simple_case_folding(spark):
    df = spark.createDataFrame([("Microſoft",), ("Straße",), ("KELVIN",), ("ÀPPLE",)], "s string")
    got = [r[0] for r in df.select(fold_case("s")).collect()]
    assert got == [simple_fold(s) for s in ["Microſoft", "Straße", "KELVIN", "ÀPPLE"]]
    assert got[0] == "microsoft"
    assert got[1] == "straße"


def test_keyword_match_rules(spark):
    titles = spark.createDataFrame([("C++_book",), ("CCC",), ("Microſoft",), ("Meta_(company)",), ("Metaxcompany",),
                                    (None,), ("APPLE_İOS",)], "symbol string")
    kws = spark.createDataFrame([("1", "C++"), ("2", "Microsoft"), ("3", "Meta_(company)"), ("4", "apple")],
                                "slot string, keyword string")
    matched = {r[0] for r in KeywordMatcher(kws.select("keyword")).matching(titles).collect()}
    assert matched == {"C++_book", "Microſoft", "Meta_(company)", "APPLE_İOS"}
    report = {r[0] for r in titles.where(report_company_filter("symbol")).collect()}
    assert report == {"APPLE_İOS"}


def test_empty_keyword_matches_every_title(spark):
    titles = spark.createDataFrame([("a",), ("b",), (None,)], "symbol string")
    kws = spark.createDataFrame([("1", "")], "slot string, keyword string")
    assert KeywordMatcher(kws.select("keyword")).matching(titles).count() == 2


def test_keyword_pairs_and_flags_equal_python(spark, odd_dir):
    from tidewatch.functions.casefold import simple_fold
    from tidewatch.sources import tables
    from tidewatch.sources.dumps import valid_rows
    symbols = [r[0] for r in valid_rows(tables.dump_lines(spark, odd_dir)).select("symbol").distinct().collect()]
    titles = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    # Made-up setting of 400 keywords: the stored ones, one repeated in capitals, and many that match nothing.
    stored = [(r["slot"], r["keyword"]) for r in tables.tracked_keywords(spark, odd_dir).collect()]
    words = stored + [("up", stored[0][1].upper())] + [(f"x{i}", f"no such title {i}") for i in range(400)]
    matcher = KeywordMatcher(spark.createDataFrame(words, "slot string, keyword string"))
    folded = [(slot, simple_fold(w)) for slot, w in words]
    want = {(t, slot) for t in symbols if t is not None for title in [simple_fold(t)] for slot, w in folded if w in title}
    got = [(r["symbol"], r["slot"]) for r in matcher.attach(titles).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
    flags = {r["symbol"]: r["tracked"] for r in matcher.flag(titles).collect()}
    assert flags == {t: t in {s for s, _ in want} for t in symbols}


def test_numbers_at_the_edge_of_64_bits(spark):
    from tidewatch.sources.dumps import parse_lines, valid_rows
    # Made-up lines around the largest and smallest numbers that fit.
    texts = {"en A 9223372036854775807 0": "valid", "en A 9223372036854775808 0": "bad_number",
             "en A 0 -9223372036854775808": "valid", "en A 0 -9223372036854775809": "bad_number",
             "en A 000000000000000000000000007 1": "valid", "en A 1 2\r": "bad_number", "en A 1": "field_count",
             "": "blank", "   ": "bad_number", "en A 1 2 ": "field_count"}
    lines = spark.createDataFrame([("pageviews-20251210-160000.gz", None, i, t) for i, t in enumerate(texts)],
                                  "file_name string, landed_at timestamp, line_no long, line string")
    assert {r["line"]: r["status"] for r in parse_lines(lines).collect()} == texts
    kept = {r["line_no"] for r in valid_rows(lines).collect()}
    assert kept == {i for i, status in enumerate(texts.values()) if status == "valid"}


def test_flag_treats_keywords_literally(spark):
    # Made-up keywords with regex syntax, including the quote terminator itself.
    kws = spark.createDataFrame([("1", "a\\Eb"), ("2", "C++"), ("3", "x|y")], "slot string, keyword string")
    titles = spark.createDataFrame([("za\\Ebz",), ("ab",), ("C++_book",), ("CC",), ("x|y_page",), ("x",), (None,)],
                                   "symbol string")
    got = {r["symbol"]: r["tracked"] for r in KeywordMatcher(kws).flag(titles).collect()}
    assert got == {"za\\Ebz": True, "ab": False, "C++_book": True, "CC": False, "x|y_page": True, "x": False,
                   None: False}
