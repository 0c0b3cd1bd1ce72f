import json
import re
import xml.dom.minidom

import pytest
from pyspark.sql import functions as F

from civicprep.functions import markup
from civicprep.operators import storm as st
from civicprep.plans import storm_jobs as stj


def _brute_items(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/storm_files.parquet").orderBy("file_path").collect()
    items = []
    for f in files:
        try:
            doc = json.loads(f.body)
        except ValueError:
            continue
        feats = doc.get("features") if isinstance(doc, dict) else None
        if not isinstance(feats, list):
            continue
        items.extend(feats)
    return items


def _expected(feature):
    props = (feature or {}).get("properties") or {}
    desc = props.get("description") if isinstance(props, dict) else None
    if not isinstance(desc, str):
        return None, 0, None
    text = re.sub(r"<(?=[0-9 ])", "&lt;", desc.strip(" \t\n\r\x0b\x0c"))
    try:
        dom = xml.dom.minidom.parseString(text)
    except Exception:
        return False, 0, None
    root = dom.documentElement
    trs = []
    if root.tagName == "table":
        for c in root.childNodes:
            if c.nodeType == c.ELEMENT_NODE and c.tagName == "tr":
                trs.append(c)
            elif c.nodeType == c.ELEMENT_NODE and c.tagName == "tbody":
                trs += [t for t in c.childNodes if t.nodeType == t.ELEMENT_NODE and t.tagName == "tr"]

    def text_of(n):
        return "".join(t.data for t in _walk(n) if t.nodeType in (t.TEXT_NODE, t.CDATA_SECTION_NODE))

    pairs = []
    for tr in trs:
        cells = [c for c in tr.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName in ("td", "th")]
        k = text_of(cells[0]).replace(" ", "_").lower() if cells else None
        v = text_of(cells[1]) if len(cells) > 1 else ""
        pairs.append((k, v or None))
    keys = [k for k, _ in pairs]
    props_map = dict(pairs) if None not in keys and len(set(keys)) == len(keys) else None
    return True, len(trs), props_map


def _walk(n):
    for c in n.childNodes:
        yield c
        yield from _walk(c)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_properties_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    items = _brute_items(spark, data_dir)
    got = {r.item_number: r for r in stj.storm_markup_properties(spark, data_dir).collect()}
    checks = {r.item_number: r for r in stj.storm_markup_check(spark, data_dir).collect()}
    assert sorted(got) == list(range(1, len(items) + 1))
    for i, feat in enumerate(items, start=1):
        ok, n, props = _expected(feat)
        r = got[i]
        assert r.markup_ok == ok, (i, feat)
        assert r.n_rows == n
        assert (dict(r.properties) if r.properties is not None else None) == props
        c = checks[i]
        assert (c.error is None) == (ok is not False)


def test_markup_rules():
    assert markup.parse_table("<table><tr><td>A b</td><td>x &amp; y</td></tr></table>")[3:] == (["a_b"], ["x & y"])
    ok, err, *_ = markup.parse_table("<table><tr><td>a</td></tr></table> junk")
    assert ok is False and err
    ok, *_ = markup.parse_table("<table><tr><td>a &lt;5</td></tr></table>   ")
    assert ok is True
    assert markup.parse_table(None)[0] is None


def test_typed_points_and_summaries(spark, sf001, out_dir):
    pts = stj.storm_survey_features(spark, sf001, out_dir=out_dir)
    rows = pts.collect()
    assert len(rows) == len(_brute_items(spark, sf001))
    for r in rows:
        p = r.properties or {}
        if p.get("deaths") and re.fullmatch(r"[+-]?[0-9]+", p["deaths"]):
            assert r.deaths == int(p["deaths"])
        else:
            assert r.deaths is None
        if r.location is not None:
            assert len(r.location) == 21 and r.location[:5] == b"\x01\x01\x00\x00\x00"
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) UTC", p.get("event_date") or "")
        if m is None:
            assert r.event_date is None
        else:
            mo, d, y, h, mi = map(int, m.groups())
            assert (r.event_date.year, r.event_date.month, r.event_date.day, r.event_date.hour) == (y, mo, d, h)
    # summaries against plain Python over the typed rows
    ev = {r.event_id: r for r in stj.storm_event_summary(spark, sf001).collect()}
    by_event = {}
    for r in rows:
        if r.event_id is not None:
            by_event.setdefault(r.event_id, []).append(r)
    assert set(ev) == set(by_event)
    for k, rs in by_event.items():
        rated = [x.ef_rating for x in rs if x.ef_rating and re.fullmatch("EF[0-5]", x.ef_rating)]
        assert ev[k].n_points == len(rs)
        assert ev[k].max_rating == (max(rated, key=lambda s: int(s[2])) if rated else None)
        inj = [x.injuries for x in rs if x.injuries is not None]
        assert ev[k].injuries == (sum(inj) if inj else None)
    groups = stj.damage_description_groups(spark, sf001).agg(F.sum("n_items")).collect()[0][0]
    assert groups == len(rows)
    ratings = stj.storm_rating_summary(spark, sf001).agg(F.sum("n_items")).collect()[0][0]
    assert ratings == len(rows)


def test_one_model_call_per_distinct_prompt(spark, sf001, out_dir):
    import json
    import os
    import uuid

    log_dir = os.path.join(out_dir, "calls")
    os.makedirs(log_dir)

    def model(prompts):
        # the model runs in worker processes: each call batch is logged to its own file
        with open(os.path.join(log_dir, uuid.uuid4().hex), "w") as fh:
            json.dump(prompts, fh)
        # made-up replies for the test: one wordy, one out of range, the rest numbers
        return ["about 0.5" if i == 0 else "7" if i == 1 else "0.25" for i in range(len(prompts))]

    out = stj.damage_severity_scores(spark, sf001, model=model, out_dir=out_dir).collect()
    calls = [p for f in os.listdir(log_dir) for p in json.load(open(os.path.join(log_dir, f)))]
    groups = stj.damage_description_groups(spark, sf001).count()
    assert len(out) == groups
    assert len(calls) == len(set(calls)) == len({r.prompt for r in out})
    for r in out:
        if r.reply.strip() == "0.25":
            assert float(r.damage_estimate) == 0.25
        else:
            assert r.damage_estimate is None
    default = stj.damage_severity_scores(spark, sf001, out_dir=out_dir).collect()
    assert all(r.damage_estimate is None or 0 <= float(r.damage_estimate) <= 1 for r in default)


def test_numbering_does_not_depend_on_partitioning(spark, sf001):
    files = spark.read.parquet(f"{sf001}/storm_files.parquet")
    runs = [
        sorted((r.item_number, r.file_path, r.pos) for r in st.feature_rows(files.repartition(n)).select(
            "item_number", "file_path", "pos").collect())
        for n in (1, 5)
    ]
    assert runs[0] == runs[1]
    # numbers run 1..N over files ordered by path, then position
    assert [r[0] for r in runs[0]] == list(range(1, len(runs[0]) + 1))
    assert [(f, p) for _, f, p in runs[0]] == sorted((f, p) for _, f, p in runs[0])
