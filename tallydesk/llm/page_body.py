"""Select a page's main content blocks, given which blocks are repeated across its host.

Repeated blocks are dropped and unique runs are kept regardless of length. Repetition alone
misclassifies two cases. An article may quote another article, so only template and notice blocks
are removed inside the main content container. Reader comments, rotating ads and the menus of a
single-page host never repeat, so blocks that the markup identifies as boilerplate are also dropped.
"""

from collections.abc import Callable, Iterable
from itertools import accumulate, compress
from typing import NamedTuple

from tallydesk.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    MAIN,
    SUSPECT,
    Block,
    Container,
)


class RepeatFlags(NamedTuple):
    """Flags for whether a block matches any other page, the host's template, or a notice."""

    anywhere: bool
    template: bool
    notice: bool


def select_main_blocks(
    blocks: list[Block], containers: list[Container], repeats: list[RepeatFlags]
) -> list[bool]:
    """Return a boolean mask of the blocks that make up the main content.

    Use the page's ``<article>`` or ``<main>`` elements if any qualify. Otherwise, use the element
    containing most of the unique text, plus every unique block outside it.
    """
    sizes = list(map(_content_length, blocks, repeats))
    non_template_sizes = [
        0 if flags.template else size for size, flags in zip(sizes, repeats)
    ]
    is_text = [
        size > 0 and (b.is_headline or not b.is_links) for b, size in zip(blocks, sizes)
    ]
    unique = [i for i, flags in enumerate(repeats) if is_text[i] and not flags.anywhere]
    is_headline = [block.is_headline and size > 0 for block, size in zip(blocks, sizes)]

    if semantic := _find_semantic_containers(
        containers, non_template_sizes, is_headline
    ):
        candidates = {i for c in semantic for i in range(c.first, c.stop) if sizes[i]}
        selected = _remove_boilerplate(
            candidates, sizes, repeats, is_headline, own_share=0.5
        )
        if not any(is_headline[i] for i in selected):
            selected.update(
                [i for i in unique if is_headline[i] and i < semantic[0].first][-1:]
            )
    else:
        is_unique = set(unique).__contains__
        body = _find_densest_container(
            containers,
            [
                [s * is_unique(i) for i, s in enumerate(sizes)],
                non_template_sizes,
                sizes,
            ],
        )
        if unique and body.stop - body.first == len(blocks):
            # The container spans the whole page, so trim it to the first and last unique blocks.
            body = body._replace(first=unique[0], stop=unique[-1] + 1)
        candidates = {i for i in range(body.first, body.stop) if is_text[i]}
        selected = _remove_boilerplate(
            candidates, sizes, repeats, is_headline, own_share=0
        ).union(unique)

    # Subheadings such as "Methods" repeat across articles. Keep those preceding a selected block.
    start = min(selected, default=0)
    for i in range(len(blocks) - 2, start, -1):
        if (
            i + 1 in selected
            and blocks[i].is_subheading
            and blocks[i].mark != FURNITURE
        ):
            selected.add(i)
    return [i in selected for i in range(len(blocks))]


def _content_length(block: Block, repeats: RepeatFlags) -> int:
    """Return the block's text length, or 0 for boilerplate.

    A ``SUSPECT`` block counts as boilerplate if it is repeated or consists of links.
    """
    is_boilerplate = block.mark == SUSPECT and (repeats.anywhere or block.is_links)
    return 0 if is_boilerplate or block.mark == FURNITURE else len(block.text)


def _remove_boilerplate(
    body: set[int],
    sizes: list[int],
    repeats: list[RepeatFlags],
    is_headline: list[bool],
    own_share: float,
) -> set[int]:
    """Drop template and notice blocks from ``body``, unless they form the article itself."""

    def size_of(indices: set[int]) -> int:
        return sum(sizes[i] for i in indices)

    # If most of a host's pages are versions of one article, that article is flagged as template.
    non_template = {i for i in body if not repeats[i].template}
    body = non_template if size_of(non_template) > own_share * size_of(body) else body
    # Treat pages that share a headline or most of their text as versions of the same article.
    notices = {i for i in body if repeats[i].notice}
    is_version = 2 * size_of(notices) >= size_of(body) or any(
        is_headline[i] for i in notices
    )
    return body if is_version else body - notices


def _make_container_sum(values: Iterable[int]) -> Callable[[Container], int]:
    prefix_sums = list(accumulate(values, initial=0))
    return lambda c: prefix_sums[c.stop] - prefix_sums[c.first]


def _find_semantic_containers(
    containers: list[Container], sizes: list[int], is_headline: list[bool]
) -> list[Container]:
    """Return any ``<article>`` or ``<main>`` elements holding the main content, in page order.

    An element scores for being ``<main>``, containing a headline and holding over a third of the
    text. On a tie, return every element at least half as long as the longest.
    """
    size_of = _make_container_sum(sizes)
    count_headlines = _make_container_sum(is_headline)
    total_size = sum(sizes)

    def score(container: Container) -> tuple[int, bool]:
        signals = (count_headlines(container) > 0) + (
            3 * size_of(container) > total_size
        )
        return (
            signals and signals + (container.kind == MAIN),
            count_headlines(container) > 0,
        )

    candidates = [c for c in containers if c.kind]
    best = max(candidates, key=lambda c: (score(c), size_of(c)), default=None)
    if best is None or not score(best)[0]:
        return []
    # Prefer an <article> nested in <main> if it has all of the headlines and most of the text.
    nested_articles = [
        c
        for c in candidates
        if c.kind == ARTICLE and best.first <= c.first and c.stop <= best.stop
        if count_headlines(c) == count_headlines(best) > 0
        and 2 * size_of(c) > size_of(best)
    ]
    if best.kind == MAIN and nested_articles:
        return [max(nested_articles, key=size_of)]
    is_tied = (
        score(c) == score(best) and 2 * size_of(c) >= size_of(best) for c in candidates
    )
    selected: list[Container] = []
    for container in sorted(
        compress(candidates, is_tied), key=lambda c: (c.first, -c.stop)
    ):
        if not selected or selected[-1].stop <= container.first:
            selected.append(container)
    return selected


def _find_densest_container(
    containers: list[Container], size_metrics: list[list[int]]
) -> Container:
    """Return the smallest container holding at least two thirds of the text.

    Block sizes come from the first entry of ``size_metrics`` that is not all zeros.
    """
    sizes = next(filter(any, size_metrics), size_metrics[-1])
    size_of = _make_container_sum(sizes)
    total_size = sum(sizes)
    candidates = (c for c in containers if 3 * size_of(c) >= 2 * total_size)
    return min(candidates, key=lambda c: c.stop - c.first)
