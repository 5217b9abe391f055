"""Parse HTML, including malformed pages, into a flat sequence of tag and text tokens."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

# Tags that do not introduce a line break.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s samp"
    " small source span strike strong sub sup time tt u var wbr".split()
)
# Tags that structure body text.
PROSE_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre tbody td th thead tr ul".split()
)
_PLAIN_TAGS = INLINE_TAGS | {"li", "p"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags and class, id or role keywords that conventionally indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select svg template"
    " video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead"
    " menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Typical maximum word count of the byline and summary below a headline.
_MAX_SUMMARY_WORDS = 40

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea|title)(?=[\s/>])(?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
      | <[!?][^>]*+>?
      | <(?P<closing>/?)(?P<name>[a-z][^\s/<>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# State and topic classes, such as `has-sidebar` or `tag-social`, do not indicate the element's own role.
_MODIFIER_CLASS_RE = re.compile(
    r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*"
)
_LABEL_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{100,};?")


class Token(NamedTuple):
    """A tag name, or the decoded `text` between two tags and its word count, at an `offset` in the page source."""

    offset: int
    tag: str = ""
    text: str = ""
    words: int = 0
    in_link: bool = False


class Page(NamedTuple):
    """A page's visible tokens and the offsets of two optional landmarks that usually contain the main text.

    `article` is the element marked up as the article. `headed` is the innermost element containing the headline
    and a substantial share of the words.
    """

    tokens: list[Token]
    article: range | None
    headed: range | None


@dataclass(slots=True)
class _Element:
    """An element spanning tokens `[first, last)`. If `has_end_tag` is set, `last` is the index of its end tag."""

    name: str
    kind: str
    first: int
    in_article: bool
    last: int = 0
    has_end_tag: bool = False
    words: int = 0
    has_landmark: bool = False


def parse_page(source: str) -> Page:
    """Parse a page in linear time, dropping comments, scripts, styles, hidden elements and boilerplate."""
    tokens, elements = _tokenize_html(source)
    cumulative_words = [
        0,
        *accumulate(0 if token.in_link else token.words for token in tokens),
    ]
    cumulative_landmarks = [
        0,
        *accumulate(token.tag in ("main", "h1") for token in tokens),
    ]

    visible_tokens, visible_elements, position = [], [], 0
    for element in elements:
        if element.first < position:
            continue
        element.words = cumulative_words[element.last] - cumulative_words[element.first]
        element.has_landmark = (
            cumulative_landmarks[element.last] > cumulative_landmarks[element.first]
        )
        if element.kind != "furniture" or _is_page_wrapper(
            element, cumulative_words[-1]
        ):
            visible_elements.append(element)
            continue
        visible_tokens += tokens[position : element.first]
        if element.name not in INLINE_TAGS:
            visible_tokens.append(Token(tokens[element.first].offset, "br"))
        position = element.last + element.has_end_tag
    visible_tokens += tokens[position:-1]

    def get_inner_offsets(element: _Element | None) -> range | None:
        return element and range(
            tokens[element.first].offset + 1, tokens[element.last].offset
        )

    total_words = sum(token.words for token in visible_tokens if not token.in_link)
    return Page(
        visible_tokens,
        get_inner_offsets(_find_main_article(visible_elements, total_words)),
        get_inner_offsets(_find_headline_container(visible_elements, total_words)),
    )


def tokens_to_text(tokens: list[Token]) -> str:
    """Render tokens as text, one line per block, collapsing whitespace to single spaces."""
    blocks = [[]]
    for token in tokens:
        if not token.tag:
            blocks[-1].append(token.text)
        elif token.tag not in INLINE_TAGS:
            blocks.append([])
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def _is_page_wrapper(element: _Element, total_words: int) -> bool:
    """Return whether the element wraps the page and must be kept even if it looks like boilerplate.

    Some frameworks wrap the entire page in a form.
    """
    if element.has_landmark:
        return 2 * element.words > total_words
    return element.name == "form" and element.words == total_words > _MAX_SUMMARY_WORDS


def _find_main_article(elements: list[_Element], total_words: int) -> _Element | None:
    """Return the largest article, skipping small ones without the headline, which are teasers for other pages."""
    articles = (
        e
        for e in elements
        if e.kind == "article" and (e.has_landmark or 3 * e.words > total_words)
    )
    return max(articles, key=lambda element: element.words, default=None)


def _find_headline_container(
    elements: list[_Element], total_words: int
) -> _Element | None:
    """Return the innermost element with the headline and more than a summary, or `main` if there is no headline."""
    headline = min(
        (e for e in elements if e.name in ("h1", "h2")),
        key=lambda element: element.name,
        default=None,
    )
    if headline is None:
        return next((element for element in elements if element.kind == "main"), None)
    min_words = headline.words + max(
        total_words / 8, min(total_words / 3, _MAX_SUMMARY_WORDS)
    )
    return next(
        (
            e
            for e in reversed(elements)
            if e.first < headline.first < e.last and e.words > min_words
        ),
        None,
    )


def _tokenize_html(source: str) -> tuple[list[Token], list[_Element]]:
    """Return all tokens plus an end-of-input sentinel, and the elements relevant to extraction, in document order."""
    tokens = []
    elements = []
    stack = []
    depth = Counter()
    position = 0

    def emit_text_until(end: int) -> None:
        if end > position:
            text = source[position:end]
            if "&" in text:
                text = html.unescape(
                    _OVERLONG_CHAR_REF_RE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            tokens.append(Token(position, "", text, len(text.split()), depth["a"] > 0))

    def close_element(name: str | None, has_end_tag: bool = False) -> None:
        """Close the named element and any unclosed descendants. `None` closes all open elements."""
        while stack:
            element = stack.pop()
            element.last = len(tokens)
            depth[element.name] -= 1
            if element.name == name:
                element.has_end_tag = has_end_tag
                return

    for match in _MARKUP_RE.finditer(source):
        emit_text_until(match.start())
        position = match.end()
        if not match["name"]:
            continue
        name, attributes = match["name"].lower(), match["attributes"]
        # Paragraphs, list items, table cells, rows and links are implicitly closed by a sibling with the same tag.
        closes_sibling = (
            stack
            and stack[-1].name == name
            and name in ("a", "dd", "dt", "li", "p", "td", "tr")
        )
        if depth[name] and (match["closing"] or closes_sibling):
            close_element(name, bool(match["closing"]))
        if not (
            match["closing"]
            or name in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            in_article = bool(stack) and (
                stack[-1].in_article or stack[-1].kind in ("article", "main")
            )
            stack.append(
                _Element(
                    name,
                    _classify_element(name, attributes, in_article),
                    len(tokens),
                    in_article,
                )
            )
            depth[name] += 1
            if stack[-1].kind or name not in _PLAIN_TAGS:
                elements.append(stack[-1])
        tokens.append(Token(match.start(), name))
    emit_text_until(len(source))
    close_element(None)
    return [*tokens, Token(len(source))], elements


def _classify_element(name: str, attributes: str, in_article: bool) -> str:
    """Classify an element as `furniture` (boilerplate or hidden), `article` or `main`; otherwise return an empty string."""
    if not attributes and (name in PROSE_TAGS or name in INLINE_TAGS):
        return ""
    attr_values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    labels = _MODIFIER_CLASS_RE.sub(
        "", " ".join(attr_values.get(key, "") for key in ("class", "id", "role"))
    )
    hints = (
        set(map(str.lower, _LABEL_WORD_RE.findall(labels))) & _BOILERPLATE_KEYWORDS
        | {name} & _BOILERPLATE_TAGS
    )
    # A header inside an article contains its headline, so it is not boilerplate.
    boilerplate_hints = hints - {"header"} if in_article else hints
    is_hidden = (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(attr_values.get("style", ""))
    )
    if name in ("html", "body"):
        return ""
    if name == "main" or attr_values.get("role") == "main":
        return "main"
    if boilerplate_hints or is_hidden:
        return "furniture"
    return (
        "article" if name == "article" or attr_values.get("role") == "article" else ""
    )
