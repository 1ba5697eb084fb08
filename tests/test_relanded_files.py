"""Files that landed more than once, on made-up dump lines."""

from __future__ import annotations

import datetime as dt
import re

from tests.helpers import UTC, hour_file, lines_of, write_tables
from tidewatch.plans.dump_audit import relanded_files


def test_copies_are_compared_without_moving_their_text(spark, tmp_path):
    first, second = (dt.datetime(2025, 12, 10, h, tzinfo=UTC) for h in (18, 19))
    texts = ["en Apple 1 0", "", "en Google 2 0"]
    same, swapped, short, once = (hour_file(10, h) for h in (1, 2, 3, 4))
    lines = [*lines_of(same, first, texts), *lines_of(same, second, texts), lines_of(same, second, texts)[0],
             *lines_of(swapped, first, texts), *lines_of(swapped, second, texts[::-1]),
             *lines_of(short, first, texts), *lines_of(short, second, texts[:2]), *lines_of(once, first, texts)]
    found = relanded_files(spark, write_tables(spark, str(tmp_path), dump_lines=lines))
    assert {r["file_name"]: (r["copies"], r["same_content"]) for r in found.collect()} == {
        same: (2, True), swapped: (2, False), short: (2, False)}
    groups = re.findall(r"Aggregate .*", found._jdf.queryExecution().optimizedPlan().toString())
    assert groups and not any(re.search(r"\bline#", group) for group in groups)
