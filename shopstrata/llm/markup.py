"""Tokenize HTML, including malformed markup, into a flat sequence of tags and text spans."""

import html
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

WORDS_KIND = "#words"
BOILERPLATE_KIND = "#furniture"
BOILERPLATE_WORDS_KIND = "#furniture words"

# Void elements never have content; inline elements do not break the flow of text.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_ELEMENTS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
# Element names and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg template video".split()
)
_BOILERPLATE_HINTS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored
    subscribe""".split()
)
# Ignore classes such as ``has-comments`` that describe an element's state or topic, not its role.
_IGNORED_HINT_PATTERN = re.compile(
    r"""(?<![^\s"'])(?:category|has|no|tag|topic|with|without)[-_]\S*"""
)
# Within an article, these elements are section or table headings rather than page headers.
_HEADINGS = frozenset("caption h1 h2 h3 h4 h5 h6 td th thead tr".split())
# Elements that are implicitly closed by the next start tag with the same name.
_OPTIONAL_END_TAG_ELEMENTS = frozenset("dd dt li option td th tr".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <[!?][^>]*>?
    | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_LETTERS_PATTERN = re.compile("[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """An HTML tag or the text between two tags.

    Attributes:
        kind: The tag name, prefixed with a slash for end tags, or one of the ``*_KIND`` constants.
        setting: The token's context: its parent element's name and the nearest enclosing class.
        text: The token's contribution to the page text.
        words: The word count, or None for a tag.
    """

    kind: str
    setting: str
    text: str
    words: int | None

    @property
    def ends_block(self) -> bool:
        """Whether this token is a tag that marks a block boundary."""
        return self.words is None and self.text == " "


class _Element(NamedTuple):
    name: str
    setting: str
    first_token: int
    is_furniture: bool


class ParsedPage:
    """A parsed page, holding its ``tokens`` and the token ranges of the requested ``elements``.

    Comments, scripts and styles produce no tokens. Hidden or boilerplate elements, such as menus
    and ads, collapse to one tag and one text token that keeps only the word count, unless they
    contain the page's headline or main element. Classes on inline elements within code are treated
    as syntax highlighting rather than boilerplate hints.
    """

    def __init__(self, markup: str, tracked_elements: Sequence[str] = ()) -> None:
        self.tokens: list[Token] = []
        self.elements: list[tuple[str, range]] = []
        self._wanted = tracked_elements
        self._open = [_Element("", "", 0, False)]
        self._open_names = Counter()
        self._last_landmark = -1

        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            if match.start() > position:
                self._add_words(markup[position : match.start()])
            position = match.end()
            _, slash, name, attributes = match.groups()
            if slash:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
        self._add_words(markup[position:])
        while len(self._open) > 1:
            self._end_innermost()

    def _add_words(self, text: str) -> None:
        if "&" in text:
            # Truncate numeric entities to avoid Python's int digit limit; 8 digits exceed Unicode.
            text = html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        self.tokens.append(
            Token(WORDS_KIND, self._open[-1].setting, text, len(text.split()))
        )

    def _start(self, name: str, attributes: str) -> None:
        if (
            name not in INLINE_ELEMENTS
            and name not in VOID_ELEMENTS
            and self._open_names["p"]
        ):
            self._end("p")
        if name in _OPTIONAL_END_TAG_ELEMENTS and self._open[-1].name == name:
            self._end_innermost()
        in_body_text = self._open_names["article"] or self._open_names["form"]
        if name == "main" or (name == "h1" and in_body_text):
            self._last_landmark = len(self.tokens)

        self._add_tag(name, name)
        if (
            name not in VOID_ELEMENTS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            hints, is_boilerplate = self._describe(name, attributes)
            setting = f"{name}.{hints or self._open[-1].setting.rpartition('.')[2]}"
            self._open.append(
                _Element(name, setting, len(self.tokens) - 1, is_boilerplate)
            )
            self._open_names[name] += 1

    def _end(self, name: str) -> None:
        if not self._open_names[name]:
            self.tokens.append(
                Token(WORDS_KIND, "", "" if name in INLINE_ELEMENTS else " ", 0)
            )
            return
        while self._end_innermost() != name:
            pass

    def _end_innermost(self) -> str:
        name, setting, start_index, is_boilerplate = self._open.pop()
        self._open_names[name] -= 1
        if is_boilerplate and self._last_landmark < start_index:
            word_count = sum(token.words or 0 for token in self.tokens[start_index:])
            del self.tokens[start_index:]
            while self.elements and self.elements[-1][1].start > start_index:
                self.elements.pop()
            self._add_tag(BOILERPLATE_KIND, name)
            self.tokens.append(Token(BOILERPLATE_WORDS_KIND, setting, "", word_count))
        else:
            if name in self._wanted:
                self.elements.append((name, range(start_index + 1, len(self.tokens))))
            self._add_tag(f"/{name}", name)
        return name

    def _add_tag(self, kind: str, name: str) -> None:
        self.tokens.append(
            Token(
                kind,
                self._open[-1].setting,
                "" if name in INLINE_ELEMENTS else " ",
                None,
            )
        )

    def _describe(self, name: str, attributes: str) -> tuple[str, bool]:
        """Return an element's first two class, id or role hints and whether it is boilerplate."""
        if not attributes or name in ("html", "body"):
            return "", name in _BOILERPLATE_ELEMENTS
        attribute_values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
        hint_text = " ".join(
            attribute_values.get(key, "") for key in ("class", "id", "role")
        )
        hints = _LETTERS_PATTERN.findall(_IGNORED_HINT_PATTERN.sub("", hint_text))
        boilerplate_hints = _BOILERPLATE_HINTS.intersection(hints)
        if name in INLINE_ELEMENTS and (
            self._open_names["pre"] or self._open_names["code"]
        ):
            boilerplate_hints = frozenset()
        elif name in _HEADINGS and self._open_names["article"]:
            boilerplate_hints -= {"header"}
        is_hidden = "hidden" in attribute_values or _HIDDEN_STYLE_PATTERN.search(
            attribute_values.get("style", "")
        )
        return (
            "-".join(hints[:2]),
            bool(boilerplate_hints or is_hidden) or name in _BOILERPLATE_ELEMENTS,
        )
