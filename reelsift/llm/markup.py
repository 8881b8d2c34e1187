"""Convert HTML to lines of text, with blank lines marking layout boundaries."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Zones classify a line by its enclosing markup, ordered from boilerplate to article content.
FURNITURE, FORM, UNMARKED, MAIN, ARTICLE = range(5)

_PARAGRAPH_TAGS = frozenset(
    """address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr
    li ol p pre summary table tbody td tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_CELL_LAYOUT_TAGS = frozenset("div h1 h2 h3 p".split())
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Keywords that indicate boilerplate when a class, id or role starts or ends with them.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog
    banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo
    cookie cookies copyright dialog disqus foot footer gdpr login masthead menu menubar modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond search share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# Comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENTS_HEADING_RE = re.compile(
    r"(?:\d+ )?(?:(?:readers?'? |user )?comments|(?:leser)?kommentare|commentaires|comentarios)"
    r"(?: ?\(\d+\))?:?|\d+ (?:comment|reply|replies|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?+""")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PARTS_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUALIFIERS = ("category", "has", "no", "tag", "with")
# Bare text in a container is a label if it is shorter than this and ends without punctuation.
_LABEL_CHARS = 20


class Line(NamedTuple):
    """A block's text, its number of non-link characters, and its zone."""

    text: str
    n_unlinked: int
    zone: int


class _Element(NamedTuple):
    name: str
    zone: int
    block: str
    in_link: bool
    first_line: int


def extract_lines(html: str) -> list[Line]:
    """Return one line per text block and a blank line wherever a container opens or closes.

    Text in scripts, styles, forms and boilerplate is dropped, and no blank line follows a headline.
    Paragraphs in adjacent containers with the same tag are separated by one blank line. Unclosed
    and unmatched tags are tolerated, and the running time is linear in the page length.
    """
    parts = _TOKEN_RE.split(html)
    page = _parse_page(parts, _BOILERPLATE_KEYWORDS)
    # Reparse if a wrapper like ``layout-sidebar`` caused all content to be dropped as boilerplate.
    if page.marks_around_article and not any(line.n_unlinked for line in page.lines):
        page = _parse_page(parts, _BOILERPLATE_KEYWORDS - page.marks_around_article)
    return [
        line
        for line_no, line in enumerate(page.lines)
        if line_no not in page.spare_blanks
    ]


def _parse_page(parts: list[str], boilerplate_keywords: frozenset[str]) -> "_Page":
    page = _Page(boilerplate_keywords)
    page.add_text(parts[0])
    for slash, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            page.close(name.lower())
        elif name:
            page.open(name.lower(), attributes)
        if text:
            page.add_text(text)
    page.end_line("body")
    return page


class _Page:
    def __init__(self, boilerplate_keywords: frozenset[str]):
        self.furniture_words = boilerplate_keywords
        self.last_marks = self.marks_around_article = frozenset()
        self.lines: list[Line] = []
        self.stack = [_Element("", UNMARKED, "", False, 0)]
        self.after_headline = False
        self.n_open = Counter()
        self.pending: list[tuple[str, _Element]] = []
        self.tags_since_text: list[str] = []
        self.spare_since_paragraph: list[int] | None = None
        self.spare_blanks: set[int] = set()

    def add_text(self, text: str) -> None:
        if self.stack[-1].zone >= UNMARKED:
            self.pending.append((_decode_entities(text), self.stack[-1]))

    def end_line(self, tag: str, slash: str = "") -> None:
        if self.pending:
            if line := " ".join("".join(text for text, _ in self.pending).split()):
                n_linked = sum(
                    len(text) + 1 for text, element in self.pending if element.in_link
                )
                _, last_element = self.pending[-1]
                self._join_siblings(line, last_element)
                self.lines.append(
                    Line(line, max(len(line) - n_linked, 0), last_element.zone)
                )
                self.after_headline = last_element.block == "h1" and not n_linked
            self.pending = []
        if tag in _CONTAINER_TAGS and not self.after_headline:
            self.lines.append(Line("", 0, self.stack[-1].zone))
            self.tags_since_text.append(slash + tag)

    def open(self, name: str, attributes: str) -> None:
        is_block = name in _PARAGRAPH_TAGS or name in _CONTAINER_TAGS
        if is_block:
            parent_block = self.stack[-1].block
            if (parent_block == "p" and name != "br") or (
                parent_block == name and name in _SIBLING_CLOSED_TAGS
            ):
                self.close(parent_block)
            elif (
                parent_block == self.stack[-1].name == "td"
                and name in _CELL_LAYOUT_TAGS
            ):
                self.stack[-1] = self.stack[-1]._replace(block="div")
                self._leave_gap()
            self.end_line(name)
        if name not in _VOID_TAGS and (is_block or not attributes.endswith("/")):
            parent = self.stack[-1]
            zone = self._zone(name, attributes, parent.zone)
            in_link = parent.in_link or (name == "a" and "href" in attributes.lower())
            block = name if is_block else parent.block
            self.stack.append(_Element(name, zone, block, in_link, len(self.lines)))
            self.n_open[name] += 1
            # A headline followed by navigation is the site name, not the article title.
            self.after_headline &= name != "nav"

    def close(self, name: str) -> None:
        if name in _PARAGRAPH_TAGS or name in _CONTAINER_TAGS:
            self.end_line(name, "/")
        while self.n_open[name]:
            closed = self.stack.pop()
            self.n_open[closed.name] -= 1
            if closed.name == "td" != closed.block:
                self._leave_gap()
            if closed.name == name:
                break
        if name in _SUBHEADING_TAGS:
            self._set_comments_aside()

    def _join_siblings(self, line: str, element: _Element) -> None:
        """Collapse blank lines to one where containers close and reopen between two paragraphs.

        A headline resets the run, and a label is joined only if it has paragraphs on both sides.
        """
        tags, self.tags_since_text = self.tags_since_text, []
        half, end = len(tags) // 2, len(self.lines)
        reopens = tags[:half] == [f"/{tag}" for tag in reversed(tags[half:])]
        if not reopens or element.block == "h1" or element.zone != UNMARKED:
            self.spare_since_paragraph = None
        elif self.spare_since_paragraph is not None:
            self.spare_since_paragraph += range(end - len(tags) + 1, end)
        if (
            element.block in _PARAGRAPH_TAGS
            or len(line) >= _LABEL_CHARS
            or not line[-1].isalnum()
        ):
            self.spare_blanks.update(self.spare_since_paragraph or ())
            self.spare_since_paragraph = []

    def _set_comments_aside(self) -> None:
        """Mark a container of any class as boilerplate if its heading is like "3 comments"."""
        container = self.stack[-1]
        is_first_line = len(
            self.lines
        ) == container.first_line + 1 and container.name in ("div", "section")
        if is_first_line and _COMMENTS_HEADING_RE.fullmatch(self.lines[-1].text):
            self.lines.pop()
            self.stack[-1] = container._replace(zone=FURNITURE)

    def _leave_gap(self) -> None:
        """Emit two container boundaries, since a table cell with paragraphs is used for layout."""
        self.end_line("div")
        self.end_line("div")

    def _zone(self, tag: str, attributes: str, parent_zone: int) -> int:
        """Return an element's zone. Main and article elements may override their parent's zone."""
        if tag == "main":
            return max(parent_zone, MAIN)
        if (
            tag == "article"
            and parent_zone == FURNITURE
            and not self.marks_around_article
        ):
            self.marks_around_article = self.last_marks
        if parent_zone == FURNITURE or tag in ("html", "body"):
            return parent_zone
        keywords = _marks(attributes) if attributes else set()
        self.last_marks = keywords & self.furniture_words
        if tag in _BOILERPLATE_TAGS or "hidden" in keywords or self.last_marks:
            return FURNITURE
        if (
            (tag == "header" or "header" in keywords)
            and parent_zone < MAIN
            and not keywords & _ARTICLE_KEYWORDS
        ):
            return FURNITURE
        if tag == "article":
            return ARTICLE
        return FORM if tag == "form" else parent_zone


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integers with thousands of digits, so truncate numeric references to eight,
    # which is still out of range for a code point.
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _marks(attributes: str) -> set[str]:
    """Return the first and last words of each class, id and role, plus ``hidden`` if applicable."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    keywords = set()
    for name in " ".join(
        values.get(attr, "") for attr in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in _NAME_PARTS_RE.findall(name)]
        if words and not any(qualifier in words for qualifier in _QUALIFIERS):
            keywords.update(
                {words[0], words[-1]} - ({"hidden"} if len(words) > 1 else set())
            )
    if "hidden" in values or _HIDDEN_STYLE_RE.search(values.get("style", "").lower()):
        keywords.add("hidden")
    return keywords
