"""Fetched advisory HTML pages: find the link to each advisory's JSON data.

Spark has no HTML parser, so this is the one step that runs Python on the
executors: an Arrow-batched pandas UDF with the standard library's
``html.parser``, over the pages table partitioned as Spark reads it.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from advisorylake.session import ship_package

DETAILS_CLASS = "vulnerability-details"
JSON_TERM = "JSON Data"


class _DetailsParser(HTMLParser):
    """Pairs the dt and dd children of the first details list by position."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.state = "before"  # before, inside, after
        self.depth = 0  # dl nesting below the details list
        self.terms: list[str] = []
        self.links: list[str | None] = []
        self.link_seen: list[bool] = []
        self.current: str | None = None  # "dt" or "dd" being read

    def handle_starttag(self, tag, attrs):
        if self.state == "before":
            if tag == "dl":
                classes = (dict(attrs).get("class") or "").split()
                if DETAILS_CLASS in classes:
                    self.state = "inside"
            return
        if self.state != "inside":
            return
        if tag == "dl":
            self.depth += 1
            return
        if self.depth:
            return
        if tag == "dt":
            self.terms.append("")
            self.current = "dt"
        elif tag == "dd":
            self.links.append(None)
            self.link_seen.append(False)
            self.current = "dd"
        elif tag == "a" and self.current == "dd" and self.links and not self.link_seen[-1]:
            # Only the first link of a dd counts, even when it has no href.
            self.link_seen[-1] = True
            self.links[-1] = dict(attrs).get("href")

    def handle_endtag(self, tag):
        if self.state != "inside":
            return
        if tag == "dl":
            if self.depth:
                self.depth -= 1
            else:
                self.state = "after"
        elif tag in ("dt", "dd") and not self.depth:
            self.current = None

    def handle_data(self, data):
        if self.state == "inside" and not self.depth and self.current == "dt":
            self.terms[-1] += data

    def json_link(self) -> str | None:
        for i, term in enumerate(self.terms):
            if term.strip() == JSON_TERM:
                return self.links[i] if i < len(self.links) else None
        return None


def find_json_link(html: str | None) -> str | None:
    """The JSON data link of one page, or None."""
    if html is None:
        return None
    parser = _DetailsParser()
    parser.feed(html)
    parser.close()
    return parser.json_link()


def json_links(html: pd.Series) -> pd.Series:
    """JSON data links of a batch of pages."""
    return html.map(find_json_link)


def extract_json_links(pages: DataFrame) -> DataFrame:
    """One row per page: url, json_url (null when not found) and error."""
    ship_package(pages.sparkSession)
    links = F.pandas_udf(json_links, StringType())
    found = pages.select("url", links(F.col("html")).alias("json_url"))
    return found.select("url", "json_url", F.col("json_url").isNull().alias("error"))
