"""Main-text extraction by inferring each site's template (Arasu and Garcia-Molina 2003).

1. A token's *occurrence vector* holds its count in each page of a host. Frequent tokens with equal
   vectors form an *equivalence class*: they were generated by the same part of a template.
2. A class is *valid* if its tokens appear in a fixed order and it nests within the other classes.
   The valid classes make up the template, and their text is boilerplate.
3. The remaining text fills the template's slots. The main text comes from the innermost template
   element that contains most of the slot text across pages with the same layout.

Vectors are encoded as sums of page hashes, so a host of any size can be aggregated without
collecting its pages or its full template in one place. Every class contains an *anchor* tag, so a
page's set of tags, its *outline*, identifies the classes it contains and only those are joined.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    avg,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwatch.llm.arrays import list_array, split_batches
from cohortwatch.llm.corpus import TEXT, store, store_with_size, text_or_empty
from cohortwatch.llm.html_tokens import (
    CLOSE,
    OPEN,
    OPEN_ARTICLE,
    OPEN_CONTAINER,
    TEXT_BLOCK,
    Token,
    tokenise_page,
)
from cohortwatch.llm.url_filter import PAGE_ID, url_host
from cohortwatch.operators.groups import lookup_join
from cohortwatch.session import ship_package

_MIN_PAGES = 3
# Tolerate a few malformed pages without invalidating the site's template.
_MIN_CONFORMING_SHARE = 0.9
# An element with this share of a page's text in its own paragraphs is content, not a wrapper.
_OWN_TEXT_SHARE = 0.2

_SHARES_TYPE = pa.struct(
    {"key": pa.int64(), "inside": pa.float64(), "own": pa.float64()}
)
_LAYOUTS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "class_id": pa.int64(),
        "layout": pa.int64(),
        "shares": pa.list_(_SHARES_TYPE),
    }
)

Shares = Mapping[int, tuple[float, float]]


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch], with_texts: bool
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html", 1 << 20):
        pages = [tokenise_page(page) for page in batch["html"].to_pylist()]
        offsets = np.cumsum([0, *map(len, pages)])
        fields = np.array([token[:3] for page in pages for token in page], np.int64).T
        tokenised = batch.drop_columns("html")
        for name, values in zip(("keys", "kinds", "weights"), fields, strict=True):
            tokenised = tokenised.append_column(name, list_array(values, offsets))
        texts = [token.text if with_texts else "" for page in pages for token in page]
        yield tokenised.append_column(
            "texts", list_array(pa.array(texts, pa.string()), offsets)
        )


def _tags() -> Column:
    tags = F.filter("keys", lambda _, i: get("kinds", i) != TEXT_BLOCK)
    return sort_array(array_distinct(tags))


def _tokenise_pages(pages: DataFrame, with_texts: bool) -> DataFrame:
    """Replace each page's HTML with its ``outline`` hash and one array column per token field."""
    ship_package(pages.sparkSession)
    hashed_pages = _pages_with_host(pages).withColumn(
        "page", xxhash64(PAGE_ID, "url", "html")
    )
    schema = (
        f"{PAGE_ID} long, url string, host string, page long, "
        "keys array<long>, kinds array<long>, weights array<long>, texts array<string>"
    )
    tokenised = hashed_pages.mapInArrow(
        partial(_tokenise_batches, with_texts=with_texts), schema
    )
    return tokenised.withColumn("outline", xxhash64(_tags()))


def _build_skeletons(pages: DataFrame) -> DataFrame:
    skeletons = _tokenise_pages(pages, with_texts=False).drop(PAGE_ID, "url", "texts")
    return store(skeletons, "page-skeletons")


def _outline_tags(skeletons: DataFrame) -> DataFrame:
    """Explode each host's distinct outlines into one row per candidate ``anchor`` tag."""
    outlines = skeletons.select("host", "outline", _tags().alias("tags")).distinct()
    return store(
        outlines.select("host", "outline", explode("tags").alias("anchor")), "outlines"
    )


def _with_classes(
    pages: DataFrame, outline_tags: DataFrame, classes: DataFrame
) -> DataFrame:
    """Add each page's ``classes``, sorted by descending support then size; null if it has none."""
    other_columns = classes.drop("host", "anchor", "support", "class_id").columns
    class_struct = struct(
        "support", F.size("members").alias("size"), "class_id", *other_columns
    )
    classes_by_outline = (
        lookup_join(
            outline_tags, store_with_size(classes), ["host", "anchor"], col("outline")
        )
        .where(col("class_id").isNotNull())
        .groupBy("host", "outline")
        .agg(sort_array(collect_list(class_struct), asc=False).alias("classes"))
    )
    return lookup_join(
        pages, store_with_size(classes_by_outline), ["host", "outline"], col("page")
    )


def _equivalence_classes(skeletons: DataFrame, min_pages: int) -> DataFrame:
    """Return the classes that contain a tag and occur in at least ``min_pages`` pages of a host."""
    count_arrays = [
        transform("keys", lambda key, i: struct(key, get("kinds", i), "page", lit(0))),
        transform(
            array_distinct("keys"), lambda key: struct(key, *map(lit, (0, 0, 1)))
        ),
    ]
    array_type = (
        "array<struct<key: long, kind: long, occurrence: long, presence: long>>"
    )
    vectors = (
        skeletons.select(
            "host", inline(concat(*[array.cast(array_type) for array in count_arrays]))
        )
        .groupBy("host", "key")
        .agg(
            F.sum(col("occurrence").cast("decimal(20)")).alias("vector"),
            F.sum("presence").alias("support"),
            F.max("kind").alias("kind"),
        )
        .where(col("support") >= min_pages)
    )
    anchor = F.min(when(col("kind") != TEXT_BLOCK, col("key")))
    return (
        vectors.groupBy("host", "vector", "support")
        .agg(collect_list("key").alias("members"), anchor.alias("anchor"))
        .where(col("anchor").isNotNull())
        .select(
            "host",
            array_min("members").alias("class_id"),
            "anchor",
            "support",
            "members",
        )
    )


def text_shares(tokens: Sequence[Sequence], boilerplate: Collection[int]) -> Shares:
    """Return each container's slot text share, with and without nested containers, in page order."""
    weights: dict[int, list[int]] = {}
    start_totals, containers, total = [], [], 0
    for key, kind, weight, *_ in tokens:
        if kind == TEXT_BLOCK:
            if key not in boilerplate:
                total += weight
                containers[-1][1] += weight
        elif kind == CLOSE:
            if (start_total := start_totals.pop()) is not None:
                containers.pop()[0] += total - start_total
        else:
            start_totals.append(None if kind == OPEN else total)
            if kind != OPEN:
                containers.append(weights.setdefault(key, [0, 0]))
    return {
        key: (inside / total, own / total)
        for key, (inside, own) in weights.items()
        if total
    }


def class_layouts(
    keys: Sequence[int], classes: Sequence[Sequence[int]]
) -> dict[int, int | None]:
    """Map each class in a page to a hash of its token order, or None if misordered or misnested.

    ``classes`` are sorted by descending priority. If two overlap without nesting, the
    lower-priority class is invalid.
    """
    class_index_by_key = {
        key: index for index, members in enumerate(classes) for key in members
    }
    seen: dict[int, list[int]] = defaultdict(list)
    open_classes: list[int] = []
    misnested = set()
    for key in keys:
        if (index := class_index_by_key.get(key)) is None:
            continue
        size = len(classes[index])
        if len(seen[index]) % size == 0:
            open_classes.append(index)
        elif open_classes[-1] != index:
            inner = open_classes[open_classes.index(index) + 1 :]
            misnested.update(max(index, other) for other in inner)
        seen[index].append(key)
        if len(seen[index]) % size == 0:
            open_classes.remove(index)
    layouts = {}
    for index, sequence in seen.items():
        order = sequence[: len(classes[index])]
        is_valid = index not in misnested and sequence == order * (
            len(sequence) // len(order)
        )
        layouts[index] = hash(tuple(order)) if is_valid else None
    return layouts


def _last_class_layout(
    keys: Sequence[int], classes: Sequence[Sequence[int]]
) -> int | None:
    """Like ``class_layouts`` for the last class, considering only the pages that contain it.

    In those pages it is equivalent to the higher-priority classes with the same occurrence count,
    so it may interleave with them.
    """
    *higher_priority, target = classes
    counts = Counter(keys)
    unmerged = [
        members
        for members in higher_priority
        if counts[members[0]] != counts[target[0]]
    ]
    merged = [
        key
        for members in classes
        for key in members
        if counts[key] == counts[target[0]]
    ]
    is_well_nested = class_layouts(keys, [*unmerged, merged])[len(unmerged)] is not None
    return class_layouts(keys, [target])[0] if is_well_nested else None


def _compute_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row_index, host in enumerate(batch["host"].to_pylist()):
            arrays = [
                batch[name][row_index].values for name in ("keys", "kinds", "weights")
            ]
            keys, kinds, weights = (values.to_numpy().tolist() for values in arrays)
            classes = batch["classes"][row_index].values.field("members").to_pylist()
            tokens = list(zip(keys, kinds, weights, strict=True))
            template = set().union(*classes)
            shares = text_shares(tokens, template)
            text_keys = {key for key, kind, _ in tokens if kind == TEXT_BLOCK}
            for class_index, layout in class_layouts(keys, classes).items():
                # Static text identifies a layout, which may use the host's containers differently.
                has_static_text = not text_keys.isdisjoint(classes[class_index])
                if has_static_text and layout is None:
                    layout = _last_class_layout(keys, classes[: class_index + 1])
                share_keys = template if has_static_text else classes[class_index]
                class_shares = [
                    (key, *shares[key]) for key in share_keys if key in shares
                ]
                rows.append((host, min(classes[class_index]), layout, class_shares))
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_LAYOUTS_SCHEMA))
        )


def _pages_with_host(pages: DataFrame) -> DataFrame:
    host = url_host(text_or_empty("url")).alias("host")
    markup = make_valid_utf8(text_or_empty("html")).alias("html")
    return pages.select(
        col(PAGE_ID).cast("long"), col("url").cast("string"), host, markup
    )


def deduce_templates(pages: DataFrame, min_pages: int = _MIN_PAGES) -> DataFrame:
    """Return one row per ``host`` and valid class, with its ``members`` and mean text ``shares``.

    A class must occur in at least ``min_pages`` pages, regardless of the host's total page count.
    """
    skeletons = _build_skeletons(pages)
    return _valid_classes(skeletons, _outline_tags(skeletons), min_pages)


def _valid_classes(
    skeletons: DataFrame, outline_tags: DataFrame, min_pages: int
) -> DataFrame:
    classes = store(_equivalence_classes(skeletons, min_pages), "token-classes")
    with_classes = _with_classes(skeletons, outline_tags, classes).dropna()
    layouts = store(
        with_classes.mapInArrow(_compute_layouts, from_arrow_schema(_LAYOUTS_SCHEMA)),
        "layouts",
    )

    class_key = ["host", "class_id"]
    conforming_share = F.max(when(col("layout").isNotNull(), col("count"))) / F.sum(
        "count"
    )
    valid_classes = (
        layouts.groupBy(*class_key, "layout")
        .count()
        .groupBy(*class_key)
        .agg(conforming_share.alias("conforming"))
        .where(col("conforming") >= _MIN_CONFORMING_SHARE)
    )
    shares = (
        layouts.select(*class_key, inline("shares"))
        .groupBy(*class_key, "key")
        .agg(*[F.round(avg(name), 6).alias(name) for name in ("inside", "own")])
        .groupBy(*class_key)
        .agg(collect_list(struct("key", "inside", "own")).alias("shares"))
    )
    return classes.join(valid_classes, class_key).join(shares, class_key, "left")


def _slot_text(
    tokens: Sequence[Token], template: Collection[int], shares: Shares
) -> str:
    """Select the main container using ``shares`` and return its text, excluding boilerplate."""
    main_key = None
    for token in tokens:
        if token.kind >= OPEN_CONTAINER and shares.get(token.key, (0, 0))[0] > 0.5:
            main_key = token.key
            if token.kind == OPEN_ARTICLE or shares[main_key][1] >= _OWN_TEXT_SHARE:
                break
    blocks, in_main = [], main_key is None
    for key, kind, _, text in tokens:
        if kind != TEXT_BLOCK:
            in_main = key == main_key or (in_main and key ^ 1 != main_key)
        elif in_main and text and key not in template:
            blocks.append(text)
    return " ".join(blocks)


def main_text(page: str, template: Collection[int], shares: Shares) -> str:
    """Extract the main text using a host's template, falling back to the page's own text shares."""
    return _main_text_from_tokens(tokenise_page(page), template, shares)


def _main_text_from_tokens(
    tokens: Sequence[Token], template: Collection[int], shares: Shares
) -> str:
    slot_text = _slot_text(
        tokens, template, {**text_shares(tokens, template), **shares}
    )
    return slot_text or _slot_text(tokens, (), text_shares(tokens, ()))


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, columns = [], [batch[name] for name in ("keys", "kinds", "weights")]
        for row_index, classes in enumerate(batch["classes"]):
            fields = [
                column[row_index].values.to_numpy().tolist() for column in columns
            ]
            tokens = list(map(Token, *fields, batch["texts"][row_index].as_py()))
            template, shares = (), {}
            if classes.is_valid:
                template = set(
                    classes.values.field("members").flatten().to_numpy().tolist()
                )
                # The rarest class is last and takes precedence: its pages are most like this one.
                share_rows = classes.values.field("shares").flatten().to_pylist()
                shares = {
                    share["key"]: (share["inside"], share["own"])
                    for share in share_rows
                }
            texts.append(_main_text_from_tokens(tokens, template, shares))
        yield batch.select([PAGE_ID, "url"]).append_column(
            TEXT, pa.array(texts, pa.string())
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted article ``text`` for each row of ``pages``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
    If ``templates`` is omitted, they are inferred from ``pages``.

    Null or empty HTML yields empty text. Pages without a host are treated as one site. A page is
    extracted without a template if its host has too few pages or the template would leave it empty
    (e.g. when all pages are identical). Duplicate rows are preserved.
    """
    skeletons = _build_skeletons(pages)
    outline_tags = _outline_tags(skeletons)
    if templates is None:
        templates = _valid_classes(skeletons, outline_tags, _MIN_PAGES)
    with_templates = _with_classes(
        _tokenise_pages(pages, with_texts=True), outline_tags, templates
    )
    return with_templates.mapInArrow(
        _extract_text_batches, f"{PAGE_ID} long, url string, {TEXT} string"
    )
