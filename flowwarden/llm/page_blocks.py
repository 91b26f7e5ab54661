"""Parse a web page into leaf blocks: runs of visible text with their enclosing elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# HTML tag groups: block-level containers, paragraph-level elements, void elements (no content),
# and elements whose content is excluded from the extracted text.
CONTAINER_TAGS = (
    "article aside center details dialog div fieldset footer form header main menu nav section td"
).split()
PROSE_TAGS = (
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p pre "
    "summary table th tr ul"
).split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BLOCK_TAGS = frozenset(CONTAINER_TAGS + PROSE_TAGS)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class names, IDs and roles that typically indicate an element's purpose.
CUES = {
    "menu": "nav navbar navigation menu breadcrumb pagination pager toolbar links skip".split(),
    "header": "header head masthead topbar top logo brand".split(),
    "footer": "footer foot colophon copyright contentinfo legal bottom".split(),
    "sidebar": "sidebar side aside widget rail complementary".split(),
    "notice": "cookie consent gdpr notice alert modal popup overlay dialog disclaimer".split(),
    "advert": "ad ads adv advert adsbygoogle adslot sponsor promo banner".split(),
    "form": "form newsletter subscribe signup login search".split(),
    "comments": "comment discussion disqus replies reply respond responses feedback".split(),
    "related": "related recommend popular trending share social tags more".split(),
    "byline": "byline author meta dateline".split(),
    "content": "content article post entry story main text body prose".split(),
}
_CUE_PATTERNS = {
    cue: re.compile(
        "|".join(word if len(word) > 5 else rf"\b{word}s?\b" for word in words)
    )
    for cue, words in CUES.items()
}

_TOKEN = re.compile(
    r"""(?P<text>(?:[^<]++|<(?![a-z!?/]))++)
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+>?
      (?P<content>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_OPTION = re.compile(r"\b(?:with|has|no) \w+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the index range of the page blocks it contains."""

    tag: str
    parent: "Element | None" = None
    cues: tuple[str, ...] = ()
    depth: int = 0
    first_block: int = 0
    end_block: int = 0


@dataclass(slots=True)
class Block:
    """Unescaped, whitespace-normalized text with its innermost enclosing block element and link density."""

    text: str
    element: Element
    link_share: float


class Page:
    """A parsed HTML page with its ``title``, and its ``blocks`` and block ``elements`` in document order.

    Error recovery for malformed markup approximates a browser's. Parsing time is linear in page length.
    """

    def __init__(self, markup: str):
        self.title = ""
        self.blocks = []
        self.elements = [Element("body")]
        self._open = [("", self.elements[0], False)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        for text, raw_tag, content, slash, tag, attributes in _TOKEN.findall(markup):
            if text:
                self._add_text(text)
            elif slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag.lower() == "title":
                self.title = self.title or " ".join(_unescape_html(content).split())
        self._finish_block()
        for _, element, _ in self._open:
            element.end_block = len(self.blocks)

    def _add_text(self, text: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(_unescape_html(text))
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._open_tags["a"] else 0
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            self._break(tag)
            return
        cues, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
        is_hidden = (
            (is_hidden or tag in _IGNORED_TAGS)
            and tag not in ("html", "body")
            and not attributes.endswith("/")
        )
        is_block = tag in _BLOCK_TAGS or ("advert" in cues and tag in ("span", "ins"))
        if is_block and not self._open[-1][2]:
            self._finish_block()
        if tag in _BLOCK_TAGS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        _, element, is_parent_hidden = self._open[-1]
        if is_block:
            element = Element(tag, element, cues, element.depth + 1, len(self.blocks))
            self.elements.append(element)
        if is_block or is_hidden or is_parent_hidden or tag == "a":
            self._open.append((tag, element, is_parent_hidden or is_hidden))
            self._open_tags[tag] += 1

    def _break(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace, and end the block on ``<hr>`` or consecutive ``<br>`` tags."""
        while (
            self._pieces
            and self._pieces[-1].isspace()
            and self._pieces[-1] != "\r"
            and tag == "br"
        ):
            self._pieces.pop()
        if tag == "hr" or (tag == "br" and self._pieces[-1:] == ["\r"]):
            self._finish_block()
        elif tag == "br":
            self._pieces.append("\r")

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._finish_block()

    def _pop(self) -> str:
        tag, element, _ = self._open[-1]
        _, parent, is_parent_hidden = self._open[-2]
        if element is not parent:
            if not is_parent_hidden:
                self._finish_block()
            element.end_block = len(self.blocks)
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        text, self._open[-1][1], min(1.0, self._link_chars / len(text))
                    )
                )
            self._pieces, self._link_chars = [], 0


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
        if "&" in text
        else text
    )


def _parse_attributes(raw_attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's cues and whether it is hidden.

    The "content" cue is dropped if any other cue matches, so ``comment-content`` is treated as a comment.
    """
    attributes = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = _LAYOUT_OPTION.sub("", " ".join(_NAME_WORD.findall(names)).lower())
    cues = (
        tuple(cue for cue, pattern in _CUE_PATTERNS.items() if pattern.search(words))
        if words
        else ()
    )
    return tuple(cue for cue in cues if cue != "content") or cues, is_hidden
