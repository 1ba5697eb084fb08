"""Tracked keywords: literal, case-insensitive substring matching at scale.

The keyword setting is a small, fixed table, as a configuration value is.  Its
keywords become one regular expression of quoted alternatives, tested once per
row inside the scan, so matching moves no page rows whatever their number.
Rows that match are then paired with the keywords they contain by an equi-join.

Two case rules exist, both literal (regex characters are plain text):

* ``fold``: simple Unicode case folding on both sides (``Microſoft`` matches
  ``Microsoft``), used when loading and for dump reports.
* ``lower``: the title is lower-cased character by character and must contain
  the lower-cased keyword, used by reports over the fact table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.casefold import fold_case

# The fixed company names of the original ranking report, lower case.
REPORT_COMPANIES = ("amazon", "apple", "facebook", "google", "microsoft")


def quote_literal(text: str) -> str:
    """A regular expression matching ``text`` literally (Java's quoting rule)."""
    if "\\E" not in text:
        return "\\Q" + text + "\\E"
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _norm(col: Column | str, case: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    if case == "fold":
        return fold_case(c)
    if case == "lower":
        return F.lower(c)
    raise ValueError(f"unknown case rule {case!r}")


@dataclass
class KeywordMatcher:
    """Matches titles against a keyword table.

    ``keywords`` has a ``keyword`` column and any label columns to carry
    (``slot``, ``company``...).  Labels come out once per matching keyword row.
    """

    keywords: DataFrame
    case: str = "fold"

    @cached_property
    def words(self) -> list[str]:
        """The distinct keywords under the case rule."""
        rows = self.keywords.select(_norm("keyword", self.case).alias("w")).where("w IS NOT NULL").distinct()
        return sorted(r["w"] for r in rows.collect())

    def contains_any(self, symbol: Column | str = "symbol") -> Column:
        """Whether a title contains at least one keyword; false for a null title."""
        if not self.words:
            return F.lit(False)
        pattern = "|".join(quote_literal(w) for w in self.words)
        return F.coalesce(_norm(symbol, self.case).rlike(pattern), F.lit(False))

    def attach(self, rows: DataFrame, symbol: str = "symbol") -> DataFrame:
        """Rows joined to every keyword row their title contains (inner join)."""
        # An inner explode would add a filter that folds the title again for every keyword;
        # every row left by ``matching`` holds one, so the outer form gives the same rows.
        title = F.col("_sym")
        held = F.filter(F.array(*[F.lit(w) for w in self.words]).cast("array<string>"), title.contains)
        pairs = (self.matching(rows, symbol).withColumn("_sym", _norm(symbol, self.case))
                 .withColumn("_kw", F.explode_outer(held)).drop("_sym"))
        return pairs.join(self.keywords.withColumn("_kw", _norm("keyword", self.case)), "_kw").drop("_kw")

    def matching(self, rows: DataFrame, symbol: str = "symbol") -> DataFrame:
        """Rows whose title contains at least one keyword."""
        return rows.where(self.contains_any(symbol))

    def flag(self, rows: DataFrame, symbol: str = "symbol", name: str = "tracked") -> DataFrame:
        """Rows with a boolean column saying whether the title matches."""
        return rows.withColumn(name, self.contains_any(symbol))


def companies_of(keywords: DataFrame) -> DataFrame:
    """Distinct company names: the lower-cased keyword values (``company`` column)."""
    return keywords.select(F.lower("keyword").alias("company")).distinct()


def company_matcher(keywords: DataFrame, case: str = "fold") -> KeywordMatcher:
    """A matcher whose keyword rows are the companies (labels: ``company``)."""
    companies = companies_of(keywords).withColumn("keyword", F.col("company"))
    return KeywordMatcher(companies, case=case)


def report_company_filter(symbol: Column | str = "symbol") -> Column:
    """The ranking report's fixed predicate: lower-cased title contains a company name."""
    low = F.lower(F.col(symbol) if isinstance(symbol, str) else symbol)
    cond = F.lit(False)
    for name in REPORT_COMPANIES:
        cond = cond | low.contains(name)
    return F.coalesce(cond, F.lit(False))
