"""The number and country-key rules against plain-Python statements of the
same rules, on generated text (odd characters included)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridscore.functions.numbers import parse_number_sql
from gridscore.operators.cleaning import with_country_key

_DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def expected_number(text):
    if text is None:
        return None
    s = re.sub(r"[% \t\n\r\f\v]", "", text)
    if s in ("", "-") or not _DECIMAL.fullmatch(s):
        return None
    return float(s)


cells = st.one_of(
    st.none(),
    st.text(alphabet="0123456789 .,-+%\tn/a", max_size=12),
    st.from_regex(r"[ ]?[+-]?[0-9]{1,7}(\.[0-9]{1,4})?%?[ ]?", fullmatch=True),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(cells, min_size=200, max_size=200))
def test_parse_number_matches_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["x"] for r in df.selectExpr("i", f"{parse_number_sql('v')} AS x").collect()}
    for i, v in enumerate(values):
        assert got[i] == expected_number(v), (v, got[i])


names = st.one_of(st.none(), st.text(alphabet="ABCabc ,.'()-éü", max_size=10))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(names, min_size=100, max_size=100),
       st.dictionaries(st.text(alphabet="ABCabc ,.'()-éü", min_size=1, max_size=6),
                       st.text(alphabet="XYZ", min_size=1, max_size=4), max_size=8))
def test_country_key_matches_rule(spark, values, alias_map):
    aliases = spark.createDataFrame(list(alias_map.items()) or [("\u0000", "none")],
                                    "alias string, canonical string")
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, country string")
    got = {r["i"]: r["country_key"] for r in with_country_key(df, aliases).collect()}
    for i, v in enumerate(values):
        t = None if v is None else v.strip(" \t\n\r\f\v")
        want = None if not t else alias_map.get(t, t)
        assert got[i] == want, (v, got[i], want)
