"""Split web pages into text blocks."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

#: Elements whose content is never text of the page.  Within a line they leave the text around them in one block.
HIDDEN = frozenset("head title script style template noscript svg iframe object canvas audio video select textarea button annotation".split())
#: What a head may hold; anything else ends it, whether or not its end tag is there.
IN_HEAD = frozenset("html head title base link meta script style noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math mfrac mi mn mo mover mroot "
    "mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover q s samp semantics small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements that end when another of the same kind begins.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
CLASS_WORD = re.compile(r"[a-z]+")
PATH_SLOTS = 192


def path_slot(word: str) -> int:
    return crc32(word.encode("utf-8", "surrogatepass")) % PATH_SLOTS


class Path(NamedTuple):
    """Where text stands: the hashed element names, and words of classes and ids, from the page's root on.

    A path has a fixed size however deep its element lies, and an element adds its own words only.
    """

    marks: int = 0
    last: str = ""

    def below(self, *words: str) -> Path:
        marks = self.marks
        for word in words:
            marks |= 1 << path_slot(word)
        return Path(marks, words[-1] if words else self.last)


class Block(NamedTuple):
    text: str
    path: Path
    linked: float  # share of the characters that are links


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Path]] = []
        self.count: dict[str, int] = {}  # open elements by name
        self.hidden, self.links = 0, 0
        self.text, self.link_chars, self.blocks = [], 0, []

    def end_block(self):
        if self.text:
            if text := " ".join("".join(self.text).split()):
                path = self.open[-1][1] if self.open else Path()
                self.blocks.append(Block(text, path, min(1.0, self.link_chars / len(text))))
            self.text, self.link_chars = [], 0

    def begin(self, tag: str, path: Path):
        self.open.append((tag, path))
        self.count[tag] = self.count.get(tag, 0) + 1
        self.hidden += tag in HIDDEN

    def end(self) -> str:
        tag, _ = self.open.pop()
        self.count[tag] -= 1
        self.hidden -= tag in HIDDEN
        return tag

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD and self.in_head():
            self.end()
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        if tag == "body":
            while self.hidden:  # whatever was left open before the page's text
                self.end()
        if tag not in HIDDEN and not self.hidden:
            self.end_block()
            self.links = 0
        if tag in VOID:
            return
        if tag in SELF_ENDING and self.open and self.open[-1][0] == tag:
            self.end()
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        above = self.open[-1][1] if self.open else Path()
        self.begin(tag, above.below(tag, *(f".{w}" for w in CLASS_WORD.findall(named))))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        if not self.count.get(tag):
            if not self.hidden:
                self.end_block()
            return
        if self.hidden:
            # A hidden element ends alone; the text around it goes on.
            while self.hidden and self.count.get(tag):
                if self.end() == tag:
                    return
        self.end_block()
        while self.end() != tag:
            pass

    def handle_data(self, data):
        if self.in_head() and not data.isspace():
            self.end()
        if not self.hidden:
            self.text.append(data)
            self.link_chars += len(data) if self.links else 0


def page_blocks(html: str | None) -> list[Block]:
    """The page's text blocks in order: character references decoded, white space runs made one space."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks
