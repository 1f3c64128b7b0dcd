"""A minimal, lenient HTML parser for selecting elements and extracting their text.

Saved pages can be truncated, have unbalanced tags and contain tag-like text in comments and scripts, which rules out
both Spark's XML functions and plain regular expressions. The parser accepts any string and runs in linear time.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape as resolve_references
from itertools import chain

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style)(?![^\s/>])({_ATTRIBUTES})>(.*?)(?:</\1\s*+>|\Z)  # an element whose content is not markup
      | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>                              # a start or end tag
      | !--(.*?)(?:-->|\Z)                                              # a comment
      | [!?][^>]*+>?                                                    # a declaration
      | /?[a-z].*                                                       # a tag that the end of the file cut off
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# HTML void elements, which never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Attribute-string suffixes of self-closing tags like <br />. A slash right after an unquoted value is part of it.
_SELF_CLOSING_SUFFIXES = frozenset(["/", " /", "\t/", "\n/", '"/', "'/"])

_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{8,})")


def unescape(text: str) -> str:
    """Decode character references. Out-of-range code points become U+FFFD, even if too long for ``int`` to parse."""
    if "&#" in text:
        text = _LONG_CHAR_REFERENCE.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", text
        )
    return resolve_references(text)


class Page:
    """A parsed page stored as parallel lists with one entry per tag, which is much cheaper than a DOM tree.

    ``tags`` holds the lowercase tag name, ``markup`` the raw attribute string and ``pieces`` the text after the tag.
    ``ends`` holds the index where the tag's element ends, and ``hidden`` the content of a comment or script.
    ``failures`` collects error messages from the extraction rules applied to the page.
    """

    def __init__(self, html: str):
        self.failures: list[str] = []
        # A synthetic first tag opens the root element. The split yields six groups and one text segment per tag.
        parts = _MARKUP.split(f"<page:>{html}")
        (
            raw_tags,
            raw_attributes,
            raw_contents,
            tags,
            self.markup,
            self.hidden,
            self.pieces,
        ) = (parts[offset::7] for offset in range(1, 8))
        self.tags = tags = [tag and tag.lower() for tag in tags]
        self.ends = ends = [len(tags)] * len(tags)
        stack: list[int] = []
        open_counts: dict[str, int] = defaultdict(int)
        for index, tag in enumerate(tags):
            if tag is None:
                ends[index] = index
                if raw_tags[index]:
                    tags[index] = raw_tags[index].lower()
                    self.markup[index], self.hidden[index] = (
                        raw_attributes[index],
                        raw_contents[index],
                    )
            elif tag[0] == "/":
                # An end tag also closes any unclosed descendants. Unmatched end tags are ignored.
                depth = open_counts[tag := tag[1:]]
                while depth and open_counts[tag] == depth:
                    ends[start_index := stack.pop()] = index
                    open_counts[tags[start_index]] -= 1
            elif tag in _VOID_TAGS or self.markup[index][-2:] in _SELF_CLOSING_SUFFIXES:
                ends[index] = index
            else:
                stack.append(index)
                open_counts[tag] += 1

    def root(self) -> "Element":
        return Element(self, 0)

    def all_text(self) -> Iterator[str]:
        """Iterate over all text segments in document order, including comment and script content."""
        return map(
            unescape, filter(None, chain.from_iterable(zip(self.hidden, self.pieces)))
        )


class Element:
    """The element opened by the tag at index ``start``. It spans ``page.pieces[start:end]``."""

    __slots__ = ("page", "start", "end")

    def __init__(self, page: Page, start: int):
        self.page = page
        self.start = start
        self.end = page.ends[start]

    def attribute(self, name: str) -> str | None:
        for attribute_name, *value_groups in _ATTRIBUTE.findall(
            self.page.markup[self.start]
        ):
            if attribute_name.lower() == name:
                return unescape("".join(value_groups))
        return None

    def select(self, tag: str, classes: str = "") -> list["Element"]:
        """Return matching descendants in document order. One class may be among others; several must match exactly."""
        page = self.page
        last_class = classes.rpartition(" ")[2]
        exact_markup = f' class="{classes}"'
        matches, index = [], self.start
        for _ in range(page.tags[self.start + 1 : self.end].count(tag)):
            index = page.tags.index(tag, index + 1)
            if last_class in page.markup[index]:
                element = Element(page, index)
                if (
                    not classes
                    or page.markup[index] == exact_markup
                    or element._has_classes(classes)
                ):
                    matches.append(element)
        return matches

    def _has_classes(self, classes: str) -> bool:
        class_list = (self.attribute("class") or "").split()
        return classes in class_list or classes == " ".join(class_list)

    def pieces(self) -> Iterator[str]:
        return map(unescape, filter(None, self.page.pieces[self.start : self.end]))

    def text(self) -> str:
        return "".join(self.pieces())

    def _descendant_places(self) -> list[int]:
        return [
            index
            for index in range(self.start + 1, self.end)
            if (self.page.tags[index] or "/")[0] != "/"
        ]

    def opening_text(self) -> str | None:
        """Return the text before the first child element, or None if there is none."""
        end = min(self._descendant_places(), default=self.end)
        return "".join(map(unescape, self.page.pieces[self.start : end])) or None

    def sole_text(self) -> str | None:
        """Return the content if it is a single text node, either direct or nested in a chain of single children."""
        page = self.page
        text_indices = [
            index for index in range(self.start, self.end) if page.pieces[index]
        ]
        if len(text_indices) == 1 and all(
            child <= text_indices[0] < page.ends[child]
            for child in self._descendant_places()
        ):
            return unescape(page.pieces[text_indices[0]])
        return None

    def code(self) -> str:
        """Return the raw content of a script element."""
        return self.page.hidden[self.start]
