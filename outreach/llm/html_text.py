"""Main text of web pages: a conditional random field labels the leaf blocks of each page.

A page is cut into blocks, the runs of text between block-level tags. Each block is described by
the tags, class names and ids around it and by its text (length, links, punctuation). A
linear-chain model trained on labelled pages decides for the whole row of blocks at once which
belong to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outreach.llm.crf import ChainModel, train_chain
from outreach.llm.labelled_pages import labelled_pages

#: Elements whose content is no text of the page. Only those that nest end at the close that matches.
_HIDDEN = frozenset("script style template noscript iframe svg textarea".split())
_NESTING = frozenset(("template", "svg"))
#: Comments, tags and declarations. A quote opens a value only after an equals sign, so any other
#: quote, and any ``>`` outside a value, means what it means to a browser. A page may end in a tag.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)"
    r"(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*)?+|[^>=])*+)(?:>|\Z)"
    r"|<(?:[!?]|/(?![a-z]))[^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_VALUE_END = re.compile(r"=\s*[^\s\"'>][^\s>]*\Z")
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))",
                    re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start and end a block of text.
_BLOCK = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li "
    "main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr "
    "ul".split())
#: An open element of these kinds ends where the next one of its group starts.
_ENDS = {"p": _BLOCK, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
         "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

#: Elements nested deeper than this follow each other instead; bounds the work per block.
_MAX_DEPTH = 100

Path = tuple[tuple[str, str], ...]


def _hidden_end(page: str, tag: str, at: int) -> int:
    """Where the content of a hidden element that starts at ``at`` ends."""
    depth = 1
    for match in re.compile(rf"<(/?){tag}(?=[\s/>])", re.IGNORECASE).finditer(page, at):
        if match[1]:
            depth -= 1
        elif tag in _NESTING:
            depth += 1
        if not depth:
            return match.start()
    return len(page)


def leaf_blocks(page: str) -> Iterator[tuple[Path, str, int]]:
    """Blocks of text in page order: the open elements (tag, attributes), the text, and how many
    of its characters are links. White space is collapsed; blocks without text are left out."""
    path: list[tuple[str, str]] = []
    text: list[str] = []
    linked = at = 0
    in_link = False

    def block() -> Iterator[tuple[Path, str, int]]:
        nonlocal linked
        joined = " ".join("".join(text).split())
        if joined:
            yield tuple(path), joined, linked
        text.clear()
        linked = 0

    while match := _MARKUP.search(page, at):
        if match.start() > at:
            piece = html.unescape(page[at:match.start()])
            text.append(piece)
            linked += in_link * len(piece)
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag in _HIDDEN:
            # Only drawings can be closed by their own tag, and not within an unquoted value.
            empty = tag == "svg" and match["attributes"].endswith("/") \
                and not _VALUE_END.search(match["attributes"])
            if not match["close"] and not empty:
                at = _hidden_end(page, tag, at)
            continue
        if tag == "a":
            in_link = not match["close"]
        if tag == "br":
            text.append(" ")
        if tag in _BLOCK:
            yield from block()
        if match["close"]:
            if any(tag == t for t, _ in path):
                while path.pop()[0] != tag:
                    pass
        elif tag not in _VOID:
            while path and tag in _ENDS.get(_last_block(path), ()):
                while path.pop()[0] not in _BLOCK:
                    pass
            del path[_MAX_DEPTH - 1:]
            path.append((tag, match["attributes"]))
    text.append(html.unescape(page[at:]))
    yield from block()


def _last_block(path: list[tuple[str, str]]) -> str:
    return next((tag for tag, _ in reversed(path) if tag in _BLOCK), "")


@lru_cache(maxsize=10_000)
def _element_features(tag: str, attributes: str) -> frozenset[str]:
    """A tag and the parts of its class names, id and role."""
    return frozenset((f"in:{tag}", *(
        f"name:{part.lower()}" for names in _NAMED.findall(attributes)
        for part in _NAME_PART.findall(" ".join(names)))))


def path_features(path: Path) -> set[str]:
    """Features of the elements around a block, and the nearest tag."""
    features = set().union(*(_element_features(*element) for element in path))
    if path:
        features.add(f"nearest:{_last_block(list(path))}")
    return features


def text_features(text: str, linked: int) -> list[str]:
    """Length in words, share of links and the last character of a block's text."""
    words = text.count(" ") + 1
    size = next((f"words:{n}" for n in (3, 10, 30) if words <= n), "words:more")
    features = [size, "ends:sentence" if text[-1] in ".!?:\"”»…。" else "ends:open"]
    if linked:
        features.append("links:most" if 2 * linked > len(text) else "links:some")
    return features


@lru_cache(maxsize=1)
def extraction_model() -> ChainModel:
    """The model trained on the labelled pages; the same on every run."""
    return train_chain([[(sorted(path_features(path) | set(text_features(text, linked))),
                          int(any("data-main" in a for _, a in path)))
                         for path, text, linked in leaf_blocks(page)]
                        for page in labelled_pages()])


class MainText:
    """Extracts main text with a trained model, remembering how paths score."""

    _REMEMBERED_PATHS = 10_000

    def __init__(self, model: ChainModel):
        self._model = model
        self._paths: dict[Path, float] = {}

    def _score(self, path: Path, text: str, linked: int) -> float:
        weight = self._model.weights.get
        if path not in self._paths:
            if len(self._paths) >= self._REMEMBERED_PATHS:
                self._paths.clear()
            self._paths[path] = sum(weight(f, 0.0) for f in path_features(path))
        return self._paths[path] + sum(weight(f, 0.0) for f in text_features(text, linked))

    def blocks(self, page: str) -> list[str]:
        """The blocks of the page's article, in page order."""
        found = list(leaf_blocks(page))
        labels = self._model.decode([self._score(*block) for block in found])
        return [text for (_, text, _), label in zip(found, labels) if label]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                      model: ChainModel | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per page: ``page_id``, ``blocks`` (array) and ``text``, the blocks joined by spaces.

    Columns named in ``keep`` are passed through after ``page_id``.
    Null or empty pages, and pages without an article, give an empty text. Ids may repeat or be
    null: every row is extracted by itself.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or extraction_model())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = MainText(shared.value)
        for batch in batches:
            *others, html_text = batch.columns
            blocks = [extractor.blocks(page.as_py() or "") for page in html_text]
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array(blocks, pa.list_(pa.string()))], schema.names)

    passed = [F.col(id_col).cast("bigint").alias("page_id"), *map(F.col, keep)]
    schema = T.StructType(pages.select(*passed).schema.fields).add("blocks", T.ArrayType(T.StringType()))
    return (pages.select(*passed, F.col(html_col).cast("string").alias("__html"))
            .mapInArrow(extract, schema).withColumn("text", F.array_join("blocks", " ")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all web pages with its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages, keep=["url"]).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
