"""Quality counts, main text of pages, languages, and the stages of the corpus pipeline."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from outreach.llm import html_text, language_id, quality_rules
from outreach.llm.byte_gru import ByteLabeller
from outreach.llm.labelled_pages import labelled_pages


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1
                for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts(spark, odd_docs, odd_texts, no_docs):
    rows = quality_rules.judge_quality(odd_docs).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in quality_rules.COUNTS[:5]) for r in rows] == [
        plain_counts(t) for t in odd_texts]
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in rows)
    assert all(r.kept == (not r.base_failed and not r.failed) for r in rows)
    assert quality_rules.judge_quality(no_docs).count() == 0


def test_quality_thresholds_name_what_is_missed(spark):
    prose = " ".join(f"the word{i} of line{i}" for i in range(30))
    texts = [prose, prose.replace("word", "##$"), prose.replace("the", "qqq").replace("of", "zzz"),
             prose + "\nsame line" * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality_rules.judge_quality(docs).orderBy("doc_id").collect()
    assert [r.failed for r in rows[:3]] == [[], ["symbols_per_word"], ["stop_word_share"]]
    assert "repeated_line_share" in rows[3].failed
    assert [r.kept for r in rows] == [True, False, False, False]


def test_main_text_of_a_page(spark):
    page = """<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>var a="</p>"</script>
    </head><body><nav><ul><li><a href=/>Home</a><li><a href=/>News</a></ul></nav>
    <div class="ad">Buy this now.</div><article><h1>A  day&nbsp;out</h1><p>We went to the sea &amp;
    <b>back</b>, which took the whole of a long day.<p>It rained.<!-- <p>hidden</p> --></article>
    <footer>&copy; Site</footer>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (3, "<p"), (None, page)],
                                  "page_id long, html string")
    text = "A day out We went to the sea & back, which took the whole of a long day. It rained."
    rows = html_text.extract_main_text(pages).collect()
    assert [(r.page_id, r.text) for r in rows if r.page_id != 3] == [
        (1, text), (2, ""), (None, text)]


def test_prose_in_languages_without_a_list_stays(spark):
    """Made-up prose; the last text has no language and too few stop words of the four lists."""
    russian = " ".join(f"дорога{i} ведёт в город{i} у реки" for i in range(20))
    greek = " ".join(f"ο δρόμος{i} πάει στην{i} πόλη" for i in range(20))
    polish = " ".join(f"droga{i} wiedzie do miasta{i} nad rzeką" for i in range(20))
    rows = [(russian, "ru"), (russian, None), (greek, "el"), (greek, None), (polish, "pl"), (polish, "en"),
            (polish, None)]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("doc_id", F.lit(1))
    assert [r.kept for r in quality_rules.judge_quality(docs).collect()] == [True] * 5 + [False] * 2


SAID = "We don't stay here for long, as the road is wet."


@pytest.mark.parametrize("markup, text", [
    (f"<p title=it's>{SAID} <b>Go</b> now.</p>", f"{SAID} Go now."),
    (f'<p><img alt="a"">{SAID}</p>', SAID),
    (f'<p><svg class="i"/>{SAID}</p>', SAID),
    (f"<p><svg><svg></svg><text>no</text></svg>{SAID}</p>", SAID),
    (f"<style-box><p>{SAID}</p></style-box>", SAID),
    (f"<p><a href=/x=\"y>{SAID}</a> Yes.</p>", f"{SAID} Yes."),
    (f"<p title = 'a > b'>{SAID}</p>", SAID),
    (f"<p><!-->{SAID}<!-- no --!> Yes.<!-- no", f"{SAID} Yes."),
    (f"<p>1 < 2. {SAID}</><script src=x /> var a = '</p>' </script></p>", f"1 < 2. {SAID}"),
    (f"<p>{SAID}</p><p class='", SAID)])
def test_tags_end_where_browsers_end_them(markup, text):
    assert [t for _, t, _ in html_text.leaf_blocks(f"<article>{markup}")] == [text]


def test_many_unclosed_tags_take_linear_time():
    extractor = html_text.MainText(html_text.extraction_model())
    for tag in ("div", "span", "b class=x{}", "section id=a{}"):
        page = "".join(f"<{tag.format(i)}>word " for i in range(40_000))
        start = time.process_time()
        extractor.blocks(page)
        assert time.process_time() - start < 5


def test_pages_keep_their_rows_and_columns(spark, tmp_path):
    """Repeated and missing ids."""
    rows = [(1, "a", f"<p>{SAID}"), (1, "b", f"<p>{SAID}"), (None, "c", f"<p>{SAID}"), (2, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet")
    found = html_text.page_texts(spark, str(tmp_path))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r.page_id or 0, r.url or "", r.n_chars == len(r.text)) for r in found.collect()) == [
        (0, "c", True), (1, "a", True), (1, "b", True), (2, "", True)]


def test_main_text_of_stored_pages(spark, sf_dir):
    """Articles stand in an ``article`` or ``main`` element, or a container named for it."""
    found = html_text.page_texts(spark, sf_dir)
    empty = found.join(spark.read.parquet(f"{sf_dir}/pages.parquet"), "page_id").where(
        "text = '' and length(html) > 1000")
    assert found.count() > 0 and empty.isEmpty()


def test_extraction_on_unseen_pages():
    """Blocks of pages that the model was not trained on."""
    extractor = html_text.MainText(html_text.extraction_model())
    right = total = 0
    for page in labelled_pages(150, seed=99):
        blocks = list(html_text.leaf_blocks(page))
        labels = extractor._model.decode([extractor._score(*b) for b in blocks])
        truth = [any("data-main" in a for _, a in path) for path, _, _ in blocks]
        right += sum(bool(a) == b for a, b in zip(labels, truth))
        total += len(truth)
    assert right / total > 0.95


def test_languages_of_held_out_documents(spark, sf_dir, no_docs):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = language_id.document_languages(spark, sf_dir).join(docs, "doc_id").where(
        "held_out and lang is not null and text is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert language_id.train_language_model(no_docs) is None
    assert language_id.identify_languages(no_docs, None).count() == 0


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame(
        [(i, t, lang) for i, (t, lang) in enumerate(
            [("ein haus und garten", "de"), ("the house and garden", "en")] * 20)]
        + [(100, None, "de"), (101, "", None), (102, "12 - 3!", "en"), (103, "the garden", None)],
        "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs)
    rows = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert [rows[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_text_without_spaces(spark):
    """Made-up sentences in two scripts, written without spaces, and a megabyte in one run."""
    rng = random.Random(3)

    def sentence(letters, size):
        return "".join(rng.choices(letters, k=size))

    scripts = {"ja": "のにをはがでとしてい日本語東京", "th": "กขคงจฉชซญดตถทนบปผ"}
    rows = [(i, sentence(scripts[lang], 150), lang) for i, lang in enumerate(["ja", "th"] * 30)]
    rows += [(100 + i, sentence(scripts[lang], 900), None) for i, lang in enumerate(["ja", "th"] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs)
    found = language_id.identify_languages(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["ja", "th"] * 35
    pooler = language_id.LanguagePooler(model)
    start = time.process_time()
    pooled, _ = pooler.pool(pa.array([sentence(scripts["th"], 350_000), None]))
    assert time.process_time() - start < 10 and model.classes[pooled[0].argmax()] == "th"


@pytest.mark.parametrize("size", [257, 480, 481, 2000])
def test_each_byte_of_a_long_word_counts_once(size):
    class Ones:
        classes = ["a", "b"]

        def label(self, words):
            return np.ones((words.shape[1], len(words), 2))

    assert language_id.LanguagePooler(Ones())._read_long(np.zeros(size, np.uint8)).tolist() == [size] * 2


def test_slopes_of_the_network_equal_differences():
    """Backpropagation against the change of the loss when one weight is moved."""
    model = ByteLabeller(["a", "b", "c"], states=4)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    words = np.random.default_rng(0).integers(97, 103, (5, 6)).astype(np.uint8)
    classes, weight = np.array([0, 1, 2, 0, 1]), np.array([1.0, 2.0, 1.0, 1.0, 3.0])

    def loss():
        right = model.label(words)[:, np.arange(5), classes]
        return -(np.log(right) * weight).sum() / weight.sum() / words.shape[1]

    for key, slopes in model._slopes(words, classes, weight).items():
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        moved = []
        for step in (1e-3, -2e-3):
            model.weights[key][at] += step
            moved.append(loss())
        model.weights[key][at] += 1e-3
        assert slopes[at] == pytest.approx((moved[0] - moved[1]) / 2e-3, rel=0.02)


def test_pipeline_stages_keep_rows_apart(spark, odd_docs):
    """Repeated and missing ids, repeated rows and columns named like results."""
    prose = [" ".join(f"the w{n}x{i} of l{n}y{i}" for i in range(40)) for n in range(6)]
    shared = " ".join(f"and s{i}" for i in range(30))
    rows = [(1, prose[0]), (1, prose[0]), (1, prose[1]), (None, prose[2]), (None, prose[2]),
            (4, f"{prose[3]}\n{shared}"), (5, f"{prose[4]}  {shared}"), (6, prose[5] + "\n"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "kept", F.lit("x")).withColumn("n_chars", F.length("text"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        columns = docs.schema
        docs = corpus_pipeline.materialize(stage(spark, docs, ""), "test")
        assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in columns]
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted(
        [(1, prose[0]), (1, prose[1]), (0, prose[2]), (4, prose[3]), (5, prose[4]),
         (6, prose[5] + "\n")])
    packed = corpus_pipeline.STAGES[4][1](spark, docs, "")
    assert packed.agg(F.countDistinct("doc_id")).first()[0] == 4
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
