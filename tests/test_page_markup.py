"""Tables inside tables and character references; the pages are made up."""

import html

from alpenglow.functions.columns import decode_references
from alpenglow.sources.tables import SCHEMAS

TEXTS = ["C&ocirc;te", "&Eacute;u &amp;ocirc; &#233;&#xE9;&#x1F600;", "a & b &; &nosuchname; &#0;x", "&nbsp;&mdash;&#150;",
         "&lt;b&gt;", "plain", "", None, "&NotEqualTilde;", "A&ampB"]


def test_references_are_decoded(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    found = [r[0] for r in df.orderBy("i").select(decode_references("t")).collect()]
    expected = [t and html.unescape(t) for t in TEXTS]
    expected[2], expected[9] = TEXTS[2], TEXTS[9]  # only references that name a character and end in ";" count
    assert found == expected


def page(spark, text):
    fetched = spark.sql("select timestamp'2024-01-01' as t").first().t
    return spark.createDataFrame([(1, 2018, "u", fetched, text)], SCHEMAS["edition_pages"])
