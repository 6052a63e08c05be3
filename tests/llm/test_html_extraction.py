import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellarwork.llm import queries
from cellarwork.llm.block_features import join_features, extract_page_features
from cellarwork.llm.block_labeller import BlockLabeller
from cellarwork.llm.html_blocks import parse_blocks
from cellarwork.llm.html_extraction import (
    TrainingSettings,
    extract_main_text,
    fit_labeller,
    load_labeller,
    extract_main_text_batch,
    save_labeller,
)
from tests.llm.corpus import sort_rows, physical_plan, generate_text
from tests.llm.sample_pages import ARTICLE, PAGES

SCHEMA = "page_id long, url string, html string"
MARKUP = "< > </ <! <![ <!-- --> <? & &# ; = \" ' / p li td a br script svg div x 1 hidden".split()


@pytest.fixture(scope="module")
def labeller(spark):
    """Fit a labeller on an empty DataFrame so that every test page is held out."""
    return fit_labeller(spark.createDataFrame([], SCHEMA))


def extract_features(*pages):
    return join_features([extract_page_features(parse_blocks(page)) for page in pages])


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c &lt;i&gt;&#233;&nbsp;&amp;amp; </p>", ["a bc <i>é &amp;"]),
        ("<div>a<p>b<p>c</div>d<br>e<hr>f", ["a", "b", "c", "d", "e", "f"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "a<span hidden>x</span><i style='DISPLAY: none'>y</i><button>z</button>b",
            ["ab"],
        ),
        ('<p title="a>b">1 < 2</p></b></div><![if x]>c', ["1 < 2", "c"]),
        ("<div>" * 3000 + "a<script>x</script></div>b", ["a", "b"]),
        ("a&#" + "9" * 5000 + ";", ["a\ufffd"]),
    ],
    ids=range(7),
)
def test_parse_blocks_returns_visible_text_blocks(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*MARKUP, " ", "<p>", "</p>", "<li>", "<td>", "<a>", "<div>"])
    )
)
def test_malformed_html_produces_finite_features(fragments):
    assert np.isfinite(extract_features("".join(fragments)).measures).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial = BlockLabeller.untrained(rng).weights
    weights = {
        name: value + rng.normal(0, 0.1, value.shape) for name, value in initial.items()
    }
    features = extract_features(PAGES["table"], "", PAGES["insets"], "one")
    labels = rng.random(features.page_sizes.sum()) < 0.5

    def loss(weight_overrides):
        logits = BlockLabeller(weights | weight_overrides).logits(features)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in BlockLabeller(weights).gradients(features, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_logits_use_bidirectional_context_from_same_page_only(labeller):
    template = "<div class='{}'>aa</div><div>bb</div><div class='{}'>cc</div>"
    pages = [
        template.format(*classes) for classes in (("", ""), ("post", ""), ("", "post"))
    ]
    batch_logits = labeller.logits(extract_features(PAGES["table"], *pages))[
        -9:
    ].reshape(3, 3)
    assert np.abs(batch_logits[1:, 1] - batch_logits[0, 1]).min() > 0.01
    assert labeller.logits(extract_features(pages[1])) == pytest.approx(
        batch_logits[1], abs=1e-4
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_handwritten_pages(labeller, layout):
    assert extract_main_text_batch([PAGES[layout]], labeller) == [ARTICLE]


def test_extracts_edge_case_pages_in_full_without_shuffle(spark, labeller):
    lines = [f"{generate_text(n, 20)}." for n in range(5000)]
    long_page = (
        f"<nav><a>Home</a></nav><article><p>{'<p>'.join(lines)}</article><footer>Legal"
    )
    text_by_page = {
        None: "",
        "": "",
        "<html><script>x": "",
        long_page: "\n".join(lines),
    }
    rows = [(page_id, None, page) for page_id, page in enumerate(text_by_page)]
    rows += [(None, "u", PAGES["insets"])] * 2
    pages_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS kept"
    )
    extracted_df = extract_main_text(pages_df, labeller)
    expected = [
        (page_id, url, text_by_page.get(page, ARTICLE)) for page_id, url, page in rows
    ]
    assert sort_rows(extracted_df.collect()) == sort_rows(expected)
    assert "Exchange" not in physical_plan(extracted_df)
    assert (
        extract_main_text(spark.createDataFrame([], SCHEMA), labeller).collect() == []
    )


def test_labeller_save_load_round_trip_preserves_logits(spark, labeller, tmp_path):
    save_labeller(spark, labeller, path := str(tmp_path / "labeller"))
    features = extract_features(*PAGES.values())
    assert np.array_equal(
        load_labeller(spark, path).logits(features), labeller.logits(features)
    )


def test_learns_site_specific_layout_from_labelled_pages(spark):
    template = "<div class='hay'>{}</div><aside class='needle'>{}</aside>"
    rows = [
        (
            template.format(generate_text(-n, 40), generate_text(n, 9)),
            generate_text(n, 9),
        )
        for n in range(1, 61)
    ]
    labelled_df = spark.createDataFrame(rows, "html string, wanted string")
    model = fit_labeller(
        labelled_df, TrainingSettings(layouts=0), main_text_column="wanted"
    )
    assert extract_main_text_batch(
        [template.format(generate_text(0, 40), "the needle")], model
    ) == ["the needle"]


def test_extracts_articles_from_sample_pages(spark, data_dir):
    actual = {
        row.page_id: row for row in queries.page_main_texts(spark, data_dir).collect()
    }
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert actual[page["page_id"]][1:] == (page["url"], text, len(text))
