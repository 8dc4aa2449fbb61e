import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.operators.fields import extract_field_map, extract_fields
from logloom.operators.templates import (
    COMBINED,
    POSITIONAL_DIALECT,
    Dialect,
    Template,
    as_template,
)
from tests.support import rules
from tests.support.compare import assert_rows, collect_column, lines_of, collect_rows

CASES = {
    "$0 $1 $2": {
        "a b ": ("a", "b", ""),
        "a b c": ("a", "b", "c"),
        "a b c d e": ("a", "b", "c d e"),
        "a b c \r\n\r": ("a", "b", "c "),
        "a\nb é😀 c\rd": ("a\nb", "é😀", "c\rd"),
        "": None,
        "a": None,
        "a b": None,
        "a\t": None,
    },
    "$0 - $1 - $2": {
        "1 - 2 -3-  - 3": ("1", "2 -3- ", "3"),
        r"\n - \t - \r": ("\n", "\t", "\r"),
        r"a\40- b - c - d": ("a - b", "c", "d"),
    },
    '"$0" "$1" "$2"': {
        '"" "" ""': ("", "", ""),
        '"one" "two" "three"': ("one", "two", "three"),
        r'"say it" "with \" " "\"quotes\""': ("say it", 'with " ', '"quotes"'),
        r'"a" "\"\"\" \" \"  \"" "b (\")"': ("a", '""" " "  "', 'b (")'),
        r'"a\\" "b" "c"': ("a\\", "b", "c"),
        r'noise \" "one" "two" "three" noise': ("one", "two", "three"),
        '"1", "2", "3"': None,
        '"1" "2" "3': None,
        '1" "2" "3"': None,
    },
    r"$0\$1x$2": {
        r"a\ bxc": ("a", " b", "c"),
        r"a\x41\ \x42xc": ("aA", " B", "c"),
        r"a\\bxc": None,
    },
}


@pytest.mark.parametrize("template", CASES)
def test_fields_end_at_first_unescaped_delimiter(spark, template):
    cases = CASES[template]
    lines = lines_of(spark, cases)
    parsed = extract_fields(
        lines, Template(template, POSITIONAL_DIALECT), prefix="f", keep_unmatched=True
    )
    expected = [
        (line, bool(values), *(values or [None] * 3)) for line, values in cases.items()
    ]
    assert_rows(parsed.drop("source", "seq", "ts"), expected)


@pytest.mark.parametrize("template", ["$0$1 $2", " $0 $1$2"])
def test_rejects_adjacent_variables(template):
    with pytest.raises(ValueError, match="nothing between"):
        Template(template, POSITIONAL_DIALECT)


def test_missing_template_defaults_to_combined_format():
    assert as_template(None) == as_template("") == Template(COMBINED)


def test_field_map_is_case_sensitive_and_keeps_last_value_of_repeated_variable(spark):
    fields = extract_field_map(lines_of(spark, ["1 2 ${b} 3"]), "$a $A ${b} $a")
    assert collect_column(fields, "fields") == [{"a": "3", "A": "2"}]


def test_supports_template_with_many_fields(spark):
    names = [f"v{i}" for i in range(40)]
    lines = lines_of(
        spark, ["|".join(names).replace("v30", r"\x7630"), "|".join(names[:30])]
    )
    fields = extract_field_map(lines, "|".join(f"${name}" for name in names))
    assert collect_column(fields, "fields") == [dict(zip(names, names))]


def test_long_field_is_not_truncated(spark):
    fields = extract_fields(
        lines_of(spark, ['"' + r"agent \x22 " * 30_000 + '" end']), '"$a" $b'
    )
    assert collect_rows(fields.select("a", "b")) == [('agent " ' * 30_000, "end")]


def test_supports_custom_dialect(spark):
    percent_dialect = Dialect(
        r"\{(\w+)\}", "%([0-9A-F]{2})", F.url_decode, escape_mark="%"
    )
    fields = extract_fields(
        lines_of(spark, ["a%20b2%C3%BC"]), Template("{left}2{right}", percent_dialect)
    )
    assert collect_rows(fields.select("left", "right")) == [("a b", "ü")]


def test_dialect_requires_capture_group_for_variable_name():
    with pytest.raises(ValueError, match="one group"):
        Dialect(r"\$\w+", "%..", F.url_decode)


def test_extra_columns_pass_through_regardless_of_name(spark):
    lines = spark.createDataFrame(
        [("a b", 1), (None, 2)], "line string, `odd.name` int"
    )
    assert collect_rows(extract_fields(lines, "$all")) == [("a b", 1, "a b")]


LINE_FRAGMENTS = st.sampled_from(
    [" ", '"', "\\", "x", "u", "2", "C3", "BC", "00", "-", "é", "\r"]
)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(LINE_FRAGMENTS, min_size=1, max_size=2).map("".join),
        min_size=3,
        max_size=3,
    ),
    st.randoms(use_true_random=True),
)
def test_extraction_matches_reference_for_random_templates_and_lines(
    spark, literals, random
):
    template = "{}$a;{}$b;{}$c".format(*literals)
    fragments = [
        *literals,
        ";",
        "\\",
        r"\x22",
        r"\xC3",
        r"\xBC",
        r"\u003B",
        r"\"",
        "x",
        "2",
    ]

    def make_random_text(_):
        return "".join(random.choices(fragments, k=random.randrange(5)))

    texts = [re.sub(r"^|\$[abc]", make_random_text, template) for _ in range(300)]
    expected = [fields for text in texts if (fields := rules.cut(text, template))]
    assert (
        collect_column(extract_field_map(lines_of(spark, texts), template), "fields")
        == expected
    )
