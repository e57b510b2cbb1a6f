"""Pages with malformed tags, made up for the test."""

import time

import pytest

from churnwise.llm.main_text import main_text


@pytest.mark.parametrize(
    "page, text",
    [
        ('<p class="a"">First text.</p><p>Second.</p>', "First text. Second."),
        ("<p title=don't>First text.</p><p>It isn't the last.</p><p>End.</p>", "First text. It isn't the last. End."),
        ("<p data-x='a > b' title = \"c > d\">Text with 1 < 2.</p>", "Text with 1 < 2."),
    ],
)
def test_quotes_delimit_values_only_after_an_equals_sign(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<b ", "<p title='", '<p title="a>', "<", "</i", "<b>x "])
def test_time_grows_in_proportion_to_unbalanced_tags(part):
    start = time.perf_counter()
    main_text("<p>Text.</p>" + part * 100_000)
    assert time.perf_counter() - start < 10
