"""Parse HTML into a flat list of text blocks with shallow text features."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Inline elements, which don't end a text block.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements with no end tag, and elements implicitly closed by the next start tag of the same name.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
# Elements whose contents are not part of the page text.
SKIPPED_TAGS = "script style title textarea noscript template svg iframe".split()

# Tags, roles, and class or ID keywords that identify main content or boilerplate.
ARTICLE_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer header masthead menu nav"
    " navbar navigation newsletter notice popup promo related search share sidebar social"
    " sponsor sponsored subscribe widget".split()
)

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <(?P<opaque>{"|".join(SKIPPED_TAGS)})(?=[\s>])(?![^<>]*/>).*?(?:</(?P=opaque)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
            (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Names such as "has-sidebar" or "tag-social" describe an element's contents, not its purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)-[\w-]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    text: str
    n_words: int
    link_density: float
    in_article: bool
    in_furniture: bool


class _Element(NamedTuple):
    """An open element, with context flags derived from it and its ancestors."""

    tag: str = ""
    in_link: bool = False
    in_article: bool = False
    in_furniture: bool = False
    in_form: bool = False

    @property
    def is_furniture(self) -> bool:
        return self.in_furniture or self.in_form

    def child(self, tag: str, attributes: str) -> "_Element":
        attr_values = {
            key.lower(): value.lower()
            for key, value in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
        }
        role = attr_values.get("role", tag).strip("\"'")
        if role == "main":
            return _Element(tag, self.in_link, True, False)
        keywords = set(
            re.findall(
                "[a-z]+",
                _MODIFIER_CLASS_PATTERN.sub("", " ".join(attr_values.values())),
            )
        )
        boilerplate_markers = BOILERPLATE_TAGS & {tag} | BOILERPLATE_KEYWORDS & keywords
        # A header inside an article contains the headline, so it isn't boilerplate.
        if self.in_article:
            boilerplate_markers -= {"header"}
        in_boilerplate = (
            self.in_furniture
            or bool(boilerplate_markers)
            and tag not in ("html", "body")
        )
        is_article = role in ARTICLE_TAGS or tag in ARTICLE_TAGS
        # Some sites wrap the whole page in a form, so articles don't inherit the form flag.
        in_form = tag == "form" or self.in_form and not is_article
        in_link = self.in_link or tag == "a" and "href" in attributes.lower()
        return _Element(
            tag, in_link, self.in_article or is_article, in_boilerplate, in_form
        )


def extract_text_blocks(html: str) -> list[Block]:
    """Return the blocks of visible text between block-level tags, in document order.

    Character references are decoded and whitespace is collapsed. Malformed markup never raises:
    unmatched end tags are ignored, and an end tag also closes any unclosed descendants.
    """
    blocks, runs = [], []
    for text, element, ends_block in _text_runs(html):
        if text:
            runs.append((unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text)), element))
        if ends_block and runs:
            if words := "".join(text for text, _ in runs).split():
                blocks.append(_build_block(words, runs))
            runs = []
    return blocks


def _build_block(words: list[str], runs: list[tuple[str, _Element]]) -> Block:
    """Build a block, setting each context flag if it applies to a majority of the words."""
    word_counts = [(len(text.split()), element) for text, element in runs]
    total_words = sum(n for n, _ in word_counts)

    def word_fraction(flag: str) -> float:
        return (
            sum(n for n, element in word_counts if getattr(element, flag)) / total_words
        )

    context_flags = (
        word_fraction("in_article") > 0.5,
        word_fraction("is_furniture") > 0.5,
    )
    return Block(" ".join(words), len(words), word_fraction("in_link"), *context_flags)


def _text_runs(html: str) -> Iterator[tuple[str, _Element, bool]]:
    """Yield each text run, its enclosing element, and whether the markup after it ends a block."""
    open_elements = [_Element()]
    open_counts = Counter()
    position = 0
    for markup in _MARKUP_PATTERN.finditer(html):
        tag = (markup["tag"] or "").lower()
        yield html[position : markup.start()], open_elements[-1], bool(
            tag
        ) and tag not in INLINE_TAGS
        position = markup.end()
        if not tag or tag in VOID_TAGS or markup["attributes"] in ("/", " /"):
            continue
        if (
            markup["closing"]
            or tag in IMPLICITLY_CLOSED_TAGS
            and open_elements[-1].tag == tag
        ):
            closed_tag = None
            while open_counts[tag] and closed_tag != tag:
                closed_tag = open_elements.pop().tag
                open_counts[closed_tag] -= 1
        if not markup["closing"]:
            open_elements.append(open_elements[-1].child(tag, markup["attributes"]))
            open_counts[tag] += 1
    yield html[position:], open_elements[-1], True
