"""XML feeds of any record type: cutting, splitting among tasks, typing and loading."""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import types as T

from loadsmith.config import fresh_database
from loadsmith.plans import xml_tables

FIELDS = "_id BIGINT, country STRING, rating DOUBLE, site ARRAY<STRUCT<city: STRING, staff: INT>>"

#: Made-up records: white space, entities, an attribute with a tag's end in it, wrong nesting, a missing closing tag.
FEED = """<?xml version="1.0"?>
<firms>
 <firm id="1"><country> DE\t</country><rating>1.5</rating><site><city>A &amp; B</city><staff>7</staff></site><site/></firm>
 <firm id = "002" note="a > b"/>
 <firm id="x"><country></country><rating>high</rating><other>1</other></firm>
 <firm id="4"><country>FR</counry></firm>
 <firm id="5"><country>lost</country>
 <firm id="6"><country>  </country></firm >
 <firm><country>007</country></firm>
</firms>
"""


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_load_names_columns_by_position_and_quarantines(spark, tmp_path):
    folder, root = str(tmp_path / "xml"), str(tmp_path / "target")
    write(folder, "a.xml", FEED)
    write(str(tmp_path / "names"), "n.txt", "firm_no, land ,score,sites\n")
    write(str(tmp_path / "short"), "n.txt", "firm_no,land,score")
    db = fresh_database(spark, "test")
    load = lambda names: xml_tables.load_xml_table(spark, folder, "firm", FIELDS, str(tmp_path / names), f"{db}.firms", root, f"{db}.bad")
    loaded = load("names")
    assert loaded.columns == ["firm_no", "land", "score", "sites"]
    good = [ET.fromstring(e) for e in re.findall(r"<firm\b[^>]*\"/>|<firm\b(?:(?!<firm\b).)*?</firm ?>", FEED.replace("a > b", "a b"), re.S) if "counry" not in e]
    assert sorted(str(r.land) for r in loaded.collect()) == sorted(str((e.findtext("country") or "").strip() or None) for e in good)
    assert sorted(r.element_no for r in spark.table(f"{db}.bad").collect()) == [3, 4]
    with pytest.raises(ValueError, match="3 names for 4 fields"):
        load("short")
    assert spark.table(f"{db}.firms").count() == 5
    write(folder, "a.xml", "<firms/>")
    assert load("names").isEmpty()
