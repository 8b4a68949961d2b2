"""Tests for HTML cleaning and text helpers. The malformed markup is synthetic."""

import random
import time
from html.parser import HTMLParser

from tests.results import evaluate
from topicloom.functions.answers import (
    answer_topics,
    free_topics,
    join_choices,
    split_topics,
)
from topicloom.functions.keys import hex_digest
from topicloom.functions.text import (
    html_to_text,
    strip_white_space,
    topic_category,
    topic_label,
    words,
)

HTML_CASES = {
    None: "",
    "<p>a</p><p>b</p>": "ab",
    " <b>a &amp; b</b>\n": "a & b",
    '<script>var t="</p>";</script><style>p{}</style><!-- c > d -->x': "x",
    "<SCRIPT type='a>b'>if (a<b) c();</SCRIPT >x": "x",
    '<script src="a.js"/>x<scripture>y': "xy",
    "x<script>never closed": "x",
    "<!DOCTYPE html><?xml version='1'?>x": "x",
    "<img alt=\"a > b\" title='c > d'>x": "x",
    "<a title=it's>x</a> it's": "x it's",
    "<title>a&amp</title>b": "a&b",
    "&am<i></i>p;": "&amp;",
    "&lt;b&gt; &amp;lt;": "<b> &lt;",
    "&NotEqualTilde; &#128512; &#x2014; &#150; &#0; A&Z": "≂̸ 😀 — – � A&Z",
    "&#" + "9" * 5000 + ";": "�",
    "&#" + "9" * 5000 + ";&#" + "0" * 200 + "65;": "�A",
    "a<!-->b<p>c</p>": "abc",
    "a<!--->b": "ab",
    "a<!-- x --!>b<p>c</p>": "abc",
    "a<!--!>b-->c": "ac",
    "1 < 2, 3 > 2 <3": "1 < 2, 3 > 2 <3",
    "<i>open <b>elements": "open elements",
    "<b>cut</b> <a href": "cut <a href",
    "<p>&nbsp;</p>": "",
    "\x1c　a\r\n é \x1f": "a\r\n é",
}


def parsed_text(fragment):
    text_nodes = []

    class TextCollector(HTMLParser):
        def handle_data(self, data):
            if self.cdata_elem is None:
                text_nodes.append(data)

    parser = TextCollector()
    parser.feed(fragment)
    parser.close()
    return "".join(text_nodes).strip()


def test_html_to_text_extracts_plain_text(spark):
    assert (
        dict(zip(HTML_CASES, evaluate(spark, html_to_text, HTML_CASES))) == HTML_CASES
    )


def test_html_to_text_matches_stdlib_parser(spark):
    parts = [
        *[
            "a",
            " ",
            "\r\n",
            "é",
            "1 < 2",
            ">",
            "&",
            "&amp",
            "&lt;",
            "amp;",
            "&#39",
            ";",
            "'",
            '"',
            "&nbsp;",
        ],
        *[
            "<p>",
            "</p>",
            "<BR/>",
            '<a href="x>y">',
            "<i class='\"'>",
            "<!-- <b> -->",
            "<!DOCTYPE html>",
        ],
        *["<script>a<b && '</i>'</script>", "<style>p>b{}</style>"],
    ]
    rng = random.Random(0)
    fragments = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    assert evaluate(spark, html_to_text, fragments) == [
        parsed_text(fragment) for fragment in fragments
    ]


def test_long_text_is_not_truncated_and_unclosed_tags_take_linear_time(spark):
    texts = ["a<b " * 200_000 + "end", "<p>word</p> " * 200_000 + "end"]
    start_time = time.monotonic()
    assert evaluate(spark, html_to_text, texts) == [texts[0], "word " * 200_000 + "end"]
    assert time.monotonic() - start_time < 60


def test_invalid_utf8_does_not_fail_job(spark):
    assert evaluate(
        spark, lambda raw: html_to_text(raw.cast("string")), [b"<b>a\xff</b>"], "binary"
    ) == ["a�"]


def test_whitespace_stripping_matches_python_strip(spark):
    texts = [
        f"{chr(code_point)}x{chr(code_point)}"
        for code_point in [*range(0x3100), 0xFEFF]
    ]
    assert evaluate(spark, strip_white_space, texts) == [text.strip() for text in texts]
    plain_texts = [text for text in texts if text[0] not in "<&"]
    assert evaluate(spark, html_to_text, plain_texts) == [
        text.strip() for text in plain_texts
    ]


def test_extracts_topic_label_and_category(spark):
    topics = ["a: b:c", "a:", ":b", "plain", "", None]
    assert evaluate(spark, topic_label, topics) == [" b", "", "b", "plain", "", None]
    assert evaluate(spark, topic_category, topics) == ["a", "a", "", "", "", None]


def test_words_are_tokenized_before_lowercasing(spark):
    assert evaluate(spark, words, ["İki x²_3 ΟΔΟΣ.Α 🍂é", "!"]) == [
        ["i̇ki", "x", "3", "οδος", "α", "é"],
        [],
    ]


def test_answers_are_stripped_once(spark):
    answers = [":\n\nHealth, AI,", "a, :b, c:", "Topics: a, b, b", " , ,"]
    assert evaluate(spark, split_topics, answers) == [
        ["Health", "AI"],
        ["a", ":b", "c"],
        ["Topics: a", "b", "b"],
        [],
    ]
    assert evaluate(spark, free_topics, ["B, a, b"]) == [["b", "a"]]


def test_concatenates_choices_and_extracts_topics(spark):
    choices = [["\n\na, b"], [None, "c\r\n"], [], None]
    assert evaluate(spark, join_choices, choices, "array<string>") == [
        "a, b,",
        ",c\r,",
        "",
        None,
    ]
    assert evaluate(spark, answer_topics, choices, "array<string>") == [
        ["a", "b"],
        [],
        [],
        [],
    ]


def test_digests_distinguish_nulls_and_field_boundaries(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        ("", ""),
        (None, None),
        ("1:a", ""),
        ("-1:", ""),
    ]
    assert spark.createDataFrame(pairs, "x string, y string").select(
        hex_digest("x", "y")
    ).distinct().count() == len(pairs)
