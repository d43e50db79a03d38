"""Loading raw JSON lines: every line becomes a row or is kept as rejected. The lines are made up."""

from offerlens.plans import raw_export

EVENTS = [
    '{"person": "p1", "event": "offer received", "time": 0, "value": {"offer id": "o1"}}',
    '{"value": {"offer_id": "o1", "reward": 5}, "time": 6, "event": "offer completed", "person": "p1"}',
    ' {"person": "p\\u00e9", "event": "transaction", "time": 7, "value": {"amount": 0.25}, "app": "x"}',
    '{"person": "p2", "event": "transaction", "time": 8, "value": {}}',
    '{"person": "p2", "event": "transaction", "time": 8}',
]
BROKEN = ['{"person": "p3", "event": "transaction", "ti', "", "   ", "null", '[{"person": "p4", "time": 1}]',
          '{"person": "p5", "event": "transaction", "time": "late", "value": {}}', "plain words", "7"]
OFFERS = ['{"id": "o1", "offer_type": "bogo", "difficulty": 5, "reward": 5, "duration": 5, "channels": []}',
          '{"id": "o2", "offer_type": "bogo", "difficulty": 5, "reward": 5, "duration": 7.0}']
MEMBERS = ['{"id": "p1", "age": 118, "became_member_on": 20170212}'] * 2


def test_every_line_is_loaded_or_kept(spark, tmp_path):
    for name, lines in zip(raw_export.EXPORTS, (OFFERS, MEMBERS, EVENTS + BROKEN)):
        (tmp_path / f"{name}.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    out = str(tmp_path / "tables")
    events = raw_export.load_raw_export(spark, str(tmp_path), out)
    rows = {(r.person, r.time, None if r.value is None else tuple(r.value)) for r in events.collect()}
    assert rows == {("p1", 0, ("o1", None, None, None)), ("p1", 6, (None, "o1", None, 5.0)),
                    ("pé", 7, (None, None, 0.25, None)), ("p2", 8, (None,) * 4), ("p2", 8, None)}
    assert events.count() == len(EVENTS)
    kept = raw_export.rejected_lines(spark, out).collect()
    assert sorted(r.line for r in kept) == sorted(BROKEN) and {r.export for r in kept} == {"transcript"}
    offers = raw_export.loaded_table(spark, out, "portfolio").orderBy("id").collect()
    assert [(o.duration, o.channels) for o in offers] == [(5.0, []), (7.0, None)]
    members = raw_export.loaded_table(spark, out, "member_profiles").collect()
    assert [(m.became_member_on, m.gender) for m in members] == [(20170212, None)] * 2
