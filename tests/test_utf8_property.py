"""UTF-8 repair agrees with a per-byte reference decoder on arbitrary bytes."""

from hypothesis import given, settings
from hypothesis import strategies as st

from sheaf.functions.text import invalid_utf8_bytes, utf8_text
from tests import fixture


def _decode_per_byte(data: bytes) -> tuple[str, int]:
    """At each position take the well-formed sequence that starts there, else one '?' for one byte.

    UTF-8 is prefix-free, so at most one width decodes to a single character.
    """
    out, bad, i = [], 0, 0
    while i < len(data):
        for width in (1, 2, 3, 4):
            chunk = data[i:i + width]
            if len(chunk) < width:
                continue
            try:
                text = chunk.decode("utf-8")
            except UnicodeDecodeError:
                continue
            if len(text) == 1:
                out.append(text)
                i += width
                break
        else:
            out.append("?")
            bad += 1
            i += 1
    return "".join(out), bad


# Bytes that form and break UTF-8 sequences: ASCII, continuation bytes and lead bytes.
interesting = st.sampled_from(
    [0x41, 0x3F, 0x2C, 0x0D, 0x80, 0x8F, 0xA3, 0xBF, 0xC2, 0xC3, 0xDF, 0xE0, 0xE3, 0xED,
     0xEF, 0xF0, 0xF4, 0xF5, 0xFF, 0x9F, 0x98]
)
byte_strings = st.one_of(st.lists(interesting, max_size=12).map(bytes), st.binary(max_size=12))


def test_reference_decoder_itself():
    assert _decode_per_byte(b"A\xc3") == ("A?", 1)
    assert _decode_per_byte(b"\xe3\x80x\xff") == ("??x?", 3)
    assert _decode_per_byte("é".encode()) == ("é", 0)


@settings(max_examples=8, deadline=None)
@given(st.lists(byte_strings, min_size=300, max_size=300))
def test_matches_reference_decoder(spark, samples):
    samples = samples + ["é€😀".encode(), b"S\xe3overa", b"\xed\xa0\x80", b"\xf4\x90\x80\x80"]
    df = fixture.byte_lines(spark, samples)
    got = df.select("raw", utf8_text("raw").alias("t"), invalid_utf8_bytes("raw").alias("n"))
    for row in got.collect():
        assert (row.t, row.n) == _decode_per_byte(bytes(row.raw)), bytes(row.raw)
