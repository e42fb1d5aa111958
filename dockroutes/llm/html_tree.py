"""Parse an HTML page into a tree of hashed elements and classify them by their markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser

# Element categories, following the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Tags and class/id/role keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select textarea".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate an element's own role.
MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
MAX_LINK_DENSITY = 0.8


def digest(text: str) -> int:
    """Return a signed 64-bit hash of the text."""
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


@dataclass(eq=False)
class Element:
    """An HTML element. ``subtree`` hashes its tags and text, but not attributes, which often vary."""

    tag: str
    parent: Element | None = None
    is_furniture: bool = False
    mark: str | None = None
    has_headline: bool = False
    has_article: bool = False
    content: list[str] = field(default_factory=list)
    subtree: int | None = None


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    role = attributes.get("role")
    is_article = "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
    content_role = (
        "article" if is_article else "main" if "main" in (tag, role) else None
    )
    is_boilerplate = tag in BOILERPLATE_TAGS or "hidden" in attributes
    if attributes and tag not in ("html", "body", "main") and tag not in HEADINGS:
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        words = NAME_WORD.findall(MODIFIER_CLASS.sub("", names))
        in_code = parent.tag in ("pre", "code")
        is_boilerplate |= not in_code and not BOILERPLATE_WORDS.isdisjoint(
            map(str.lower, words)
        )
    return Element(tag, parent, is_boilerplate, content_role, has_headline=tag == "h1")


class Page(HTMLParser):
    """A parsed HTML page. Repairs malformed markup while parsing and has no nesting depth limit."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("")]
        # Text runs in document order, each with its enclosing element; None ends a block.
        self._runs: list[tuple[Element, str] | None] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._unseen = 0
        # Browsers treat "<![" like "<?": it opens a comment that ends at the next ">".
        self.feed(html.replace("<![", "<?["))
        self.close()
        self._close_from(1)
        self._runs.append(None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = (
            tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS and not self._unseen
        )
        if is_block:
            self._runs.append(None)
        if tag in VOID_TAGS:
            return
        if is_block:
            while self._open[self._block_depths[-1]].tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(self._block_depths[-1])
            self._block_depths.append(len(self._open))
        self._unseen += tag in NON_TEXT_TAGS
        self._depths[tag].append(len(self._open))
        self._open.append(_build_element(tag, dict(attrs), self._open[-1]))
        self.elements.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths and (tag not in INLINE_TAGS or depths[-1] > self._block_depths[-1]):
            self._close_from(depths[-1])
        elif tag in ("p", "br"):
            self._runs.append(None)

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._runs.append((self._open[-1], data))
            if words := data.split():
                self._open[-1].content.append(" ".join(words))

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            parent = element.parent
            self._depths[element.tag].pop()
            self._unseen -= element.tag in NON_TEXT_TAGS
            if self._block_depths[-1] == len(self._open):
                self._block_depths.pop()
                self._runs.append(None)
            if element.content:
                element.subtree = digest("\0".join([element.tag, *element.content]))
                parent.content.append(f"<{element.subtree}>")
                element.content.clear()
            # A form or container wrapping the whole article is not boilerplate, whatever its name.
            if element.mark == "main" or element.mark and element.has_headline:
                element.has_article = True
            element.is_furniture &= not element.has_article or element.tag == "aside"
            parent.has_headline |= element.has_headline
            parent.has_article |= element.has_article and not element.is_furniture

    def subtrees(self) -> list[int]:
        """Return the sorted, distinct hashes of subtrees that contain visible text."""
        return sorted({element.subtree for element in self.elements} - {None})

    def main_text(
        self, template_hashes: Container[int] = (), fixed_hashes: Container[int] = ()
    ) -> tuple[str, int]:
        """Return the space-joined main text blocks and the number of template subtrees removed.

        Subtrees in ``template_hashes`` are removed, but those inside or enclosing a marked article
        must also be in ``fixed_hashes``. Boilerplate is then dropped, along with everything outside
        the marked articles or, if there are none, the main element. On pages that mark neither,
        blocks with high link density are dropped.
        """
        marked_ancestors = set()
        for element in reversed(self.elements):
            if element.mark or element in marked_ancestors:
                marked_ancestors.add(element.parent)
        regions, n_removed = {self.elements[0]: "body"}, 0
        for element in self.elements[1:]:
            if (parent_region := regions.get(element.parent)) is None:
                continue
            region = (
                parent_region
                if parent_region == "article"
                else element.mark or parent_region
            )
            is_marked = (
                region == "article" or element.mark or element in marked_ancestors
            )
            if element.subtree in (fixed_hashes if is_marked else template_hashes):
                n_removed += 1
            elif not element.is_furniture:
                regions[element] = region

        blocks, runs = defaultdict(list), []
        for run in self._runs:
            if run and run[0] in regions:
                runs.append(run)
            elif runs and not run:
                text = " ".join("".join(data for _, data in runs).split())
                region = regions[runs[0][0]]
                link_chars = sum(
                    len(data.strip()) for element, data in runs if element.tag == "a"
                )
                if text and (
                    region != "body" or link_chars <= MAX_LINK_DENSITY * len(text)
                ):
                    blocks[region].append(text)
                runs = []
        return (
            " ".join(blocks["article"] or blocks["main"] or blocks["body"]),
            n_removed,
        )
