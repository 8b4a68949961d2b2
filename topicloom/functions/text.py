"""Convert HTML to plain text, extract topic labels and tokenise text."""

from __future__ import annotations

import html
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# All characters that ``str.strip`` removes; U+3000 is the highest such code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_ATTRIBUTES = r"""(?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !-- (?: -?> | .*? (?: --!?> | \Z ) )
      | script (?=[\s/>]) {_ATTRIBUTES} (?<!/)> .*? (?: </script (?=[\s/>]) [^>]*+ >? | \Z )
      | style (?=[\s/>]) {_ATTRIBUTES} (?<!/)> .*? (?: </style (?=[\s/>]) [^>]*+ >? | \Z )
      | /?[a-z] {_ATTRIBUTES} >
      | [/!?] [^>]*+ >
      | (?<=(<)) ( [a-z/!?] {_ATTRIBUTES} \Z )  # A tag that never closes is text. Taking it whole avoids rescans.
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _html_to_text(fragment: str) -> str:
    # Decode each text node separately: entities never span tags, and decoded text must not be parsed as markup.
    try:
        return "".join(
            map(html.unescape, filter(None, _MARKUP.split(fragment)))
        ).strip()
    except ValueError:
        # A decimal entity exceeded Python's digit limit for int conversion. Truncating to eight significant digits
        # is safe because that is already outside the Unicode range.
        return _html_to_text(_DECIMAL_ENTITY.sub(r"&#\1", fragment))


def _plain_texts(fragments: pa.Array) -> pa.Array:
    fragments = fragments.fill_null("")
    has_markup = pc.match_substring_regex(fragments, "[<&]")
    parsed = pa.array(
        map(_html_to_text, fragments.filter(has_markup).to_pylist()), fragments.type
    )
    return pc.replace_with_mask(
        pc.utf8_trim(fragments, WHITE_SPACE), has_markup, parsed
    )


def html_to_text(fragment: Column | str) -> Column:
    """Extract text from an HTML fragment, decoding entities and trimming whitespace. Null becomes ``''``.

    Tags, comments, declarations, scripts and styles are dropped, and the remaining text is joined without a
    separator. The UDF is marked non-deterministic only so that a filter on its result doesn't evaluate it twice.
    """
    return F.arrow_udf(_plain_texts, StringType()).asNondeterministic()(
        F.make_valid_utf8(fragment)
    )


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would remove only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def topic_label(topic: Column | str) -> Column:
    """Return the second segment of ``category:label``, untrimmed, or the whole topic if it has no colon."""
    return F.substring_index(F.substring_index(topic, ":", 2), ":", -1)


def topic_category(topic: Column | str) -> Column:
    """Return the text before a topic's first colon, or ``''`` if it has no colon."""
    return F.left(topic, F.instr(topic, ":") - 1)


def words(text: Column | str) -> Column:
    """Tokenise text into lowercased runs of letters and decimal digits, preserving order and duplicates."""
    return F.array_remove(
        F.split(F.lower(F.regexp_replace(text, r"[^\p{L}\p{Nd} ]+", " ")), " "), ""
    )
