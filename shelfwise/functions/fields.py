"""Splitting one export line into its CSV fields.

The rule, applied to each line on its own:

* one carriage return at the end of the line is dropped;
* fields are separated by commas outside quotes;
* outside quotes a double quote opens quoting; inside, a doubled quote is
  a literal quote and a single one closes quoting;
* a quote that is never closed runs to the end of the line;
* the quote characters themselves are not part of the value.

The split is done with two regular expressions evaluated in the JVM:
one extracts the raw text of every field, the other removes the quoting.
Possessive quantifiers keep the matcher linear on long review texts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import strip_final_cr

# One comma followed by the raw text of the next field: runs of ordinary
# characters and quoted sections, where a quoted section may hold commas
# and doubled quotes and may be cut off by the end of the line.
_FIELD_AFTER_COMMA = r',((?:[^,"]++|"(?:[^"]++|"")*+(?:"|\z))*+)'
# A quoted section inside one raw field, with its content captured.
_QUOTED_SECTION = r'"((?:[^"]++|"")*+)(?:"|\z)'
# Length that takes the rest of an array in ``slice`` (start + length
# must stay within a 32-bit int).
_REST = 2**31 - 2


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def raw_fields(line) -> Column:
    """Array with the raw (still quoted) text of every field of a line.

    Two commas are put in front of the line and the first match is
    dropped again, so that an empty line yields one empty field and every
    field is found by the same ``comma + field`` pattern.
    """
    text = F.concat(F.lit(",,"), strip_final_cr(_col(line)))
    found = F.regexp_extract_all(text, F.lit(_FIELD_AFTER_COMMA), 1)
    return F.slice(found, 2, _REST)


def unquote(raw) -> Column:
    """Value of one raw field: quoted sections lose their quotes and
    doubled quotes inside them become single quotes.

    Most fields hold no quote at all; they are returned as they are and
    only fields with a quote go through the regular expressions.
    """
    raw = _col(raw)
    inner = F.regexp_replace(raw, _QUOTED_SECTION, "$1")
    return F.when(F.instr(raw, '"') == 0, raw).otherwise(F.regexp_replace(inner, '""', '"'))


def _leading_pattern(n: int) -> str:
    one = _FIELD_AFTER_COMMA[1:]
    return r"\A" + one + "".join(f"(?:(,){one})?" for _ in range(n - 1))


def leading_fields(line, n: int):
    """The first ``n`` raw fields of a line, and a test of its length.

    Returns ``(fields, has_at_least)``: ``fields`` is the list of the
    first ``n`` raw fields (a missing field reads as ''), and
    ``has_at_least(k)`` for ``k <= n`` is true when the line has ``k`` or
    more fields.  The fields and the tests are exactly those of the full
    split: where field ``n`` ends is decided by the quoting of fields 1
    to ``n`` alone, so the matcher can stop there, and a long text in a
    later field, which no answer depends on, is not scanned.  Use
    :func:`unquote` on the fields that are needed.
    """
    text = strip_final_cr(_col(line))
    pattern = _leading_pattern(n)
    fields = [F.regexp_extract(text, pattern, 1)]
    for i in range(1, n):
        fields.append(F.regexp_extract(text, pattern, 2 * i + 1))

    def has_at_least(k: int) -> Column:
        if k <= 1:
            return F.lit(True)
        if k > n:
            raise ValueError(f"can only test up to {n} fields")
        return F.regexp_extract(text, pattern, 2 * k - 2) == F.lit(",")
    return fields, has_at_least


def split_fields(line) -> Column:
    """Array of the field values of a line (at least one element)."""
    return F.transform(raw_fields(line), unquote)


def field(fields, n: int) -> Column:
    """Field ``n`` (1-based) of a split line, NULL when the line is shorter."""
    return F.get(_col(fields), n - 1)
