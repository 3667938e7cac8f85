"""Finding the document that a web page was made from: the page's title is how the text begins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def beginning(text: Column, chars: int) -> Column:
    """The first characters of a text, white space taken as one space."""
    return F.trim(F.substring(F.regexp_replace(F.trim(F.substring(text, 1, 2 * chars)), r"\s+", " "), 1, chars))


def page_title(html: Column) -> Column:
    title = F.regexp_extract(html, r"<title>([^<]*)", 1)
    for name, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"), ("&amp;", "&")):
        title = F.replace(title, F.lit(name), F.lit(char))
    return title
