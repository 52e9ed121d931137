"""CSV line parsing round-trips arbitrary fields and flags wrong field counts."""

from hypothesis import given, settings
from hypothesis import strategies as st

from sheaf.sources.csv_lines import CsvField, parse_lines
from tests import fixture

FIELDS = tuple(CsvField(f"c{i}", "string") for i in range(4))
text = st.text(alphabet=st.sampled_from(list('ab ,"é?')), max_size=8)


def _quote(value: str) -> str:
    if value == "" or any(ch in value for ch in ',"'):
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(text, min_size=4, max_size=4), min_size=150, max_size=150),
       st.lists(st.integers(min_value=1, max_value=6), min_size=150, max_size=150))
def test_round_trip_and_field_counts(spark, rows, widths):
    lines = [b"header"]
    expected = {}
    for i, (fields, width) in enumerate(zip(rows, widths)):
        used = (fields * 2)[:width]
        lines.append(",".join(_quote(f) for f in used).encode("utf-8"))
        expected[i + 2] = (used, width)
    parsed = parse_lines(fixture.byte_lines(spark, lines), FIELDS).collect()
    assert len(parsed) == len(rows)
    for row in parsed:
        used, width = expected[row.line_no]
        if width == 4:
            assert row.reason is None
            assert [row.c0, row.c1, row.c2, row.c3] == [v if v != "" else None for v in used]
        else:
            assert row.reason == "field_count"
