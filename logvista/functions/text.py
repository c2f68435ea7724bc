"""Repair of text stored as doubly encoded ``=XX`` byte pairs.

Damaged titles hold CJK text whose UTF-8 bytes were each read as one
character and then written back as the UTF-8 bytes of that character, in
``=XX`` notation. So every original byte shows up as a pair of tokens:
``C2 xx`` for a byte ``xx`` in 80..BF and ``C3 Ay`` for a byte ``Ey``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, Unicode spaces and the byte-order mark included.
_EDGE_SPACE = r"(?U)^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"
_HEX_PAIR = "^[0-9A-Fa-f]{2}$"


def repair_double_encoded(text: Column) -> tuple[Column, Column, Column]:
    """Return ``(utf8_hex, repaired, ok)`` for a damaged title column.

    Steps: trim surrounding white space, delete every newline, split on '=',
    drop empty tokens and read tokens in pairs. ``('C2', x)`` gives ``x``;
    ``('C3', y)`` with ``y`` starting with 'A' gives 'E' and y's second
    character. ``ok`` needs at least one pair, an even token count, every
    pair following a rule, every token two hex digits and valid UTF-8 bytes.
    ``utf8_hex`` (upper case) and ``repaired`` are NULL unless ``ok``.
    """
    cleaned = F.regexp_replace(F.regexp_replace(text, _EDGE_SPACE, ""), "\n", "")
    tokens = F.filter(F.split(cleaned, "=", -1), lambda t: t != "")
    n = F.size(tokens)
    pair_idx = F.sequence(F.lit(0), F.greatest(n / 2 - 1, F.lit(-1)).cast("int"))
    pair_idx = F.when(n >= 2, pair_idx).otherwise(F.array().cast("array<int>"))

    def byte_hex(i: Column) -> Column:
        lead = F.element_at(tokens, i * 2 + 1)
        tail = F.element_at(tokens, i * 2 + 2)
        return (F.when(lead == "C2", tail)
                .when((lead == "C3") & tail.startswith("A"), F.concat(F.lit("E"), F.substring(tail, 2, 1))))

    pieces = F.transform(pair_idx, byte_hex)
    rules_ok = F.forall(pieces, lambda p: p.isNotNull())
    hex_ok = F.forall(tokens, lambda t: t.rlike(_HEX_PAIR))
    hex_text = F.upper(F.array_join(pieces, ""))
    raw = F.unhex(hex_text)
    utf8_ok = F.coalesce(F.is_valid_utf8(raw.cast("string")), F.lit(False))
    ok = (n >= 2) & (n % 2 == 0) & rules_ok & hex_ok
    ok = F.when(ok, utf8_ok).otherwise(F.lit(False))
    return (F.when(ok, hex_text), F.when(ok, raw.cast("string")), ok)
