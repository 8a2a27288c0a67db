"""Extract one line of text per HTML block and classify each line from its markup."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from itertools import filterfalse
from typing import NamedTuple

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
# Matches a comment, an element without page text, a tag, or a declaration. Any may be truncated.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?/][^>]*(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
# Matches the word boundary in names like "cookieBanner", but not in generated ones like "bdAdXy".
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
# Classes like "has-sidebar" and "comments-open" describe page state, not the element's own role.
_STATE_CLASS_PATTERN = re.compile(
    r"\b(has|with|no|tag|category)[-_]|[-_](open|closed|enabled|disabled)$"
)

# Block elements start a new line, void elements have no end tag, and implicitly closed elements
# end at a sibling's start tag.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
# Elements that contain authored text.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
# Tags, and keywords in a class, id or role, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising alert breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies dialog disqus modal newsletter notice
    pagination popup promo related replies reply share sharing social sponsor sponsored
    subscribe""".split()
)
# Page layout keywords. These also mark boilerplate, but may appear on a wrapper of the article.
_LAYOUT_KEYWORDS = frozenset(
    "banner footer masthead menu nav navbar navigation sidebar".split()
)

# Candidate regions for the main content: the page at large, the main element, an article inside a
# layout element, or any other article.
_PAGE, _MAIN, _FRAMED_ARTICLE, _ARTICLE = range(4)
# A block with at least this fraction of its text in links is treated as navigation.
_LINK_DENSITY_THRESHOLD = 0.7


class Role(IntEnum):
    """A line's markup-based class: boilerplate (`FURNITURE`), article prose, or neither."""

    FURNITURE = 0
    UNMARKED = 1
    PROSE = 2


class Line(NamedTuple):
    """The text and role of one block."""

    text: str
    role: Role


class _ElementContext(NamedTuple):
    """The context that text inherits from its enclosing elements."""

    tag: str = ""
    region: int = _PAGE
    furniture: bool = False
    frame: bool = False
    form: bool = False
    prose: bool = False
    headline: bool = False
    link: bool = False


class _Block(NamedTuple):
    """A line, the element context at its start, and whether it is mostly links."""

    line: Line
    place: _ElementContext = _ElementContext()
    is_links: bool = False


def extract_text_lines(html: str, use_markup: bool = True) -> list[Line]:
    """Return non-blank blocks in document order, with entities decoded and whitespace collapsed.

    Boilerplate (`Role.FURNITURE`) covers elements flagged by tag, role or class name, forms, blocks
    that are mostly links, and everything outside the article or main element with the main content.
    Prose is a heading, paragraph or similar element inside an `<article>`. If `use_markup` is
    false, all lines are unmarked.
    """
    raw_blocks = [
        (text, runs) for runs in _blocks(html) if (text := _join_text_runs(runs))
    ]
    if not use_markup:
        return [Line(text, Role.UNMARKED) for text, _ in raw_blocks]
    blocks = [_build_block(text, runs) for text, runs in raw_blocks]
    body_region, headline_region = _find_main_regions(
        [block for block in blocks if block.line.role != Role.FURNITURE]
    )
    return [
        (
            line
            if context.region == (headline_region if context.headline else body_region)
            else Line(line.text, Role.FURNITURE)
        )
        for line, context, _ in blocks
    ]


def _build_block(text: str, runs: list[tuple[str, _ElementContext]]) -> _Block:
    """Build a classified block, removing inline boilerplate such as buttons."""
    content_runs = [
        (run_text, ctx)
        for run_text, ctx in runs
        if not (ctx.furniture or ctx.frame or ctx.form)
    ]
    content_text = (
        text if len(content_runs) == len(runs) else _join_text_runs(content_runs)
    )
    if not content_text:
        return _Block(Line(text, Role.FURNITURE))
    context = content_runs[0][1]
    is_link_dense = len(
        _join_text_runs([run for run in content_runs if run[1].link])
    ) >= _LINK_DENSITY_THRESHOLD * len(content_text)
    if context.region >= _FRAMED_ARTICLE and context.prose:
        return _Block(Line(content_text, Role.PROSE), context, is_link_dense)
    return _Block(
        Line(content_text, Role.FURNITURE if is_link_dense else Role.UNMARKED),
        context,
        is_link_dense,
    )


def _find_main_regions(blocks: list[_Block]) -> tuple[int, int]:
    """Return the regions that contain the page's body text and its headline.

    An article takes priority unless it is a teaser: only links, or less text than a main element
    that has the headline. An article inside a layout element is chosen only if it has the page's
    only headline or only text.
    """
    headline_regions = {block.place.region for block in blocks if block.place.headline}
    text_lengths = Counter()
    for line, context, is_link_dense in blocks:
        if not (context.headline or is_link_dense):
            text_lengths[context.region] += len(line.text)
    if _ARTICLE in headline_regions or (
        headline_regions == {_FRAMED_ARTICLE} and not text_lengths[_ARTICLE]
    ):
        return max(headline_regions), max(headline_regions)
    if _MAIN in headline_regions and text_lengths[_MAIN] > text_lengths[_ARTICLE]:
        return _MAIN, _MAIN
    priority = (_ARTICLE, _MAIN, _PAGE, _FRAMED_ARTICLE)
    body_region = next(
        filter(text_lengths.get, priority), max(headline_regions, default=_ARTICLE)
    )
    return body_region, _MAIN if _MAIN in headline_regions else body_region


def _join_text_runs(runs: list[tuple[str, _ElementContext]]) -> str:
    return " ".join("".join([text for text, _ in runs]).split())


def _blocks(html: str) -> list[list[tuple[str, _ElementContext]]]:
    """Parse HTML into text runs per block, ignoring unmatched end tags and inferring missing ones."""
    stack = [_ElementContext()]
    open_tags = Counter()
    blocks = [[]]

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            open_tags[closed_tag := stack.pop().tag] -= 1
            if closed_tag == tag:
                break

    parts = (
        _MARKUP.split(_OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
        + [""] * 4
    )
    for text, is_end_tag, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            blocks[-1].append((unescape(text), stack[-1]))
        if not tag:
            continue
        if (tag := tag.lower()) in _BLOCK_TAGS and blocks[-1]:
            blocks.append([])
        if is_end_tag:
            close_element(tag)
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            if tag in _BLOCK_TAGS:
                close_element("p")
            if tag == "a" or (tag in _IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag):
                close_element(tag)
            stack.append(_get_child_context(stack[-1], tag, attributes))
            open_tags[tag] += 1
    return blocks


def _get_child_context(
    parent: _ElementContext, tag: str, attributes: str
) -> _ElementContext:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get(
        "style", ""
    ).lower().replace(" ", "")
    identifiers = " ".join(
        [attrs[name] for name in ("class", "id", "role") if name in attrs]
    )
    return _place(parent, tag, identifiers, attrs.get("role", tag).lower(), is_hidden)


@lru_cache(maxsize=4096)
def _place(
    parent: _ElementContext, tag: str, identifiers: str, role: str, is_hidden: bool
) -> _ElementContext:
    keywords = set() if tag in ("html", "body", "main") else _words(identifiers)
    is_page_header = parent.region == _PAGE and (
        tag == "header" or "header" in keywords
    )
    is_layout = (
        parent.frame
        or is_page_header
        or tag == "nav"
        or bool(keywords & _LAYOUT_KEYWORDS)
    )
    is_boilerplate = (
        is_hidden or tag in _BOILERPLATE_TAGS or bool(keywords & _BOILERPLATE_KEYWORDS)
    )
    region = {"main": _MAIN, "article": _FRAMED_ARTICLE if is_layout else _ARTICLE}.get(
        role, _PAGE
    )
    return _ElementContext(
        tag,
        region=max(parent.region, region),
        furniture=parent.furniture or is_boilerplate,
        frame=is_layout and region <= parent.region,
        form=tag == "form" or (parent.form and region == _PAGE),
        prose=tag in _PROSE_TAGS or (parent.prose and region == _PAGE),
        headline=tag == "h1" or (parent.headline and tag not in _BLOCK_TAGS),
        link=parent.link or tag == "a",
    )


def _words(identifiers: str) -> set[str]:
    """Tokenise an element's class, id and role values into keywords, skipping state classes."""
    normalized_names = _CAMEL_CASE_BOUNDARY.sub("-", identifiers).lower().split()
    return set(
        re.findall(
            "[a-z]+",
            " ".join(filterfalse(_STATE_CLASS_PATTERN.search, normalized_names)),
        )
    )
