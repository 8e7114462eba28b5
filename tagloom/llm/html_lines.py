"""Extract the text lines of an HTML page, each with its DOM context."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements that start a new line of text.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_CONTAINERS = frozenset(
    "article aside body center details dialog div footer form header html main nav section".split()
)
_BLOCKS = (
    _PROSE
    | _CONTAINERS
    | frozenset("address dl fieldset figure hr menu ol summary table tr ul".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that never contain the main content, and words in a class, id or role that suggest boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related share sidebar social sponsor sponsored subscribe""".split()
)
# Prefixes of classes such as "has-sidebar", which describe the page rather than the element.
_STATE_WORDS = frozenset("category has is no tag with".split())
# Words that accompany boilerplate words in widget names, such as "related-posts", but rarely in section titles.
_WIDGET_WORDS = frozenset(
    "area articles bar block box container links list posts section slot widget wrapper".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))
            | (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>?(.*?)(?:</\1[^>]*+>?|\Z))
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python rejects integer strings with thousands of digits, and eight digits already exceed any valid code point.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True, eq=False, repr=False)
class Hint:
    """A likely boilerplate element that may still contain the main content, linked to its nearest such ancestor."""

    number: int
    depth: int
    outer: "Hint | None"

    def with_outer_ones(self) -> set["Hint"]:
        hints, hint = set(), self
        while hint:
            hints.add(hint)
            hint = hint.outer
        return hints


NO_HINT = Hint(-1, 0, None)


class DomContext(NamedTuple):
    """A line's position in the DOM. ``container`` identifies its outermost article, or else its nearest container."""

    block: str = "html"
    container: int = 0
    in_article: bool = False
    in_main: bool = False
    is_furniture: bool = False
    in_header: bool = False
    in_link: bool = False
    hint: Hint = NO_HINT

    @property
    def is_heading(self) -> bool:
        return self.block in _HEADINGS

    @property
    def is_prose(self) -> bool:
        return self.block in _PROSE


class Line(NamedTuple):
    """A block's text, with entities decoded and whitespace collapsed. ``is_link`` means all its words are in links."""

    text: str
    place: DomContext
    is_link: bool


def extract_lines(html: str) -> list[Line]:
    """Return a page's lines in order, including the title. Malformed markup is parsed roughly as a browser would."""
    lines, fragments, link_flags = [], [], set()
    # Each stack entry holds an open element's tag, its context and the context of the innermost block.
    stack = [("", DomContext(), DomContext())]
    open_counts = Counter()
    line_context = stack[0][2]

    def close_element(tag: str) -> None:
        while True:
            closed_tag = stack.pop()[0]
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    tokens = iter([*_MARKUP.split(html), None, None, "/", "html", ""])
    for tag_index, (
        text,
        raw_tag,
        raw_text,
        closing_slash,
        tag,
        attributes,
    ) in enumerate(zip(*[tokens] * 6), 1):
        # Exclude inline boilerplate, such as a button, from the line's text.
        _, context, block_context = stack[-1]
        if (
            text
            and context.is_furniture <= block_context.is_furniture
            and context.hint is block_context.hint
        ):
            fragments.append(unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)))
            if any(map(str.isalnum, fragments[-1])):
                link_flags.add(context.in_link)
        if raw_text and raw_tag.lower() == "title":
            lines.append(Line(raw_text, DomContext("title", is_furniture=True), False))
        if not tag:
            continue
        if (tag := tag.lower()) in _BLOCKS:
            if fragments and (line_text := " ".join("".join(fragments).split())):
                lines.append(Line(line_text, line_context, link_flags == {True}))
            fragments, link_flags = [], set()
            if open_counts["p"] and not closing_slash:
                close_element("p")
            if (
                not closing_slash
                and tag in ("li", "dt", "dd", "td", "th")
                and stack[-1][1].block == tag
            ):
                close_element(tag)
        if tag == "br":
            fragments.append(" ")
        elif closing_slash:
            if open_counts[tag]:
                close_element(tag)
        elif tag not in _VOID_TAGS and (
            tag in _BLOCKS or tag == "a" or not attributes.endswith("/")
        ):
            context = _child_context(stack[-1][1], tag, attributes, tag_index)
            stack.append((tag, context, context if tag in _BLOCKS else stack[-1][2]))
            open_counts[tag] += 1
        if not fragments:
            line_context = stack[-1][2]
    return lines


def _child_context(
    parent: DomContext, tag: str, attributes: str, tag_index: int
) -> DomContext:
    in_content = parent.in_article or parent.in_main
    if tag in ("html", "body", "main"):
        is_boilerplate, hint = False, NO_HINT
    else:
        is_hidden, has_keyword = (
            _classify_element(tag, attributes, in_content)
            if attributes
            else (False, False)
        )
        # In a code block, a class such as "comment" is only syntax highlighting.
        is_hinted = (
            (has_keyword and parent.block != "pre")
            or tag == "form"
            or (tag == "header" and not in_content)
        )
        is_boilerplate = parent.is_furniture or is_hidden or tag in _BOILERPLATE_TAGS
        hint = (
            Hint(tag_index, parent.hint.depth + 1, parent.hint)
            if is_hinted
            else parent.hint
        )
    return DomContext(
        tag if tag in _BLOCKS else parent.block,
        tag_index if tag in _CONTAINERS and not parent.in_article else parent.container,
        parent.in_article or tag == "article",
        parent.in_main or tag == "main",
        is_boilerplate,
        parent.in_header or tag == "header",
        parent.in_link or tag == "a",
        hint,
    )


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str, in_content: bool) -> tuple[bool, bool]:
    """Return whether an element is hidden, and whether its class, role or id suggests boilerplate."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    names = [
        re.split("[-_]+", name)
        for key in ("class", "role")
        for name in attrs.get(key, "").split()
    ]
    # Heading and section ids are slugs of their titles, such as "related-work", so they can match by accident.
    id_words = re.findall("[a-z]+", attrs.get("id", ""))
    may_be_section = in_content or tag == "section"
    if (
        id_words
        and tag not in _HEADINGS
        and (not may_be_section or set(id_words) <= _BOILERPLATE_WORDS | _WIDGET_WORDS)
    ):
        names.append(id_words)
    return is_hidden, any(
        words[0] not in _STATE_WORDS and not _BOILERPLATE_WORDS.isdisjoint(words)
        for words in names
    )
