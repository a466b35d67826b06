"""Signals of an element's purpose in the page, derived from its classes, id and role.

Keyword matches can be misleading, so they are split by type. `comment-list` is a *full* match:
every token is a layout word. In `category-legal` or `margin-top` the keyword is only a *fragment*
of the name. Weak keywords, which can also refer to topics or directions, produce *loose* signals.
The model learns a weight for each signal.
"""

import re
from functools import lru_cache

# Keywords that sites use to name page sections, in the most common languages on the web.
CONTENT_WORDS = (
    """article articlebody artikel articulo beitrag blog body contenido content contenu
    entry inhalt main post prose story text""".split()
)
BOILERPLATE_WORDS = {
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination submenu",
    "header": "cabecera entete hdr header kopfzeile logo masthead topbar",
    "footer": "colophon contentinfo copyright footer ftr fusszeile",
    "sidebar": "aside complementary seitenleiste sidebar widget widgets",
    "notice": "consent cookie cookies gdpr modal overlay paywall popup",
    "advert": """ad ads adsbygoogle adsense advert advertisement adverts anzeige promo publicidad
        publicite sponsor sponsored werbung""",
    "form": "form login newsletter signin signup subscribe toolbar",
    "comments": """comentario comentarios comment commentaire commentaires commenti commentlist
        comments kommentar kommentare replies respond""",
}
WEAK_BOILERPLATE_WORDS = {
    "menu": "links skip tabs",
    "header": "banner brand head top",
    "footer": "bottom foot legal",
    "sidebar": "popular rail recommended related side trending",
    "notice": "alert disclaimer notice",
    "advert": "advertising promoted",
    "form": "search share sharing social tags",
    "comments": "discussion feedback reply responses",
}

# Keywords that only describe an element's position or structure.
STRUCTURAL_WORDS = (
    """app area articles bar block box buttons col column container global group inline
    inner item js layout left list module outer page panel posts primary reader right row secondary
    section site slot stories unit user wrap wrapper""".split()
)

SIGNALS = (
    *BOILERPLATE_WORDS,
    "first fragment",
    "later fragment",
    "loose",
    "loose fragment",
    "loose id",
    "content",
    "content fragment",
)
SIGNAL_BITS = {signal: 1 << idx for idx, signal in enumerate(SIGNALS)}
BOILERPLATE_MASK = SIGNAL_BITS["content"] - 1

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

_WORD_TO_SECTION = {
    word: section
    for section, words in BOILERPLATE_WORDS.items()
    for word in words.split()
}
_WEAK_WORD_SET = frozenset(" ".join(WEAK_BOILERPLATE_WORDS.values()).split())
_LAYOUT_WORDS = _WEAK_WORD_SET.union(_WORD_TO_SECTION, CONTENT_WORDS, STRUCTURAL_WORDS)


@lru_cache(maxsize=2**14)
def name_signs(names: str) -> int:
    """Return a bitmask of the `SIGNALS` found in the space-separated `names`. Ids start with `#`."""
    return sum(
        {
            SIGNAL_BITS[signal]
            for name in names.split()
            for signal in _signals_for_name(name)
        }
    )


def _signals_for_name(name: str) -> list[str]:
    tokens = [token.lower() for token in NAME_TOKEN_PATTERN.findall(name)]
    is_full_match = _LAYOUT_WORDS.issuperset(tokens)
    if boilerplate_sections := [
        _WORD_TO_SECTION[token] for token in tokens if token in _WORD_TO_SECTION
    ]:
        if is_full_match:
            return boilerplate_sections
        return ["first fragment" if tokens[0] in _WORD_TO_SECTION else "later fragment"]
    if not _WEAK_WORD_SET.isdisjoint(tokens):
        # Article sections derive their ids from headings, so one-word ids get a separate signal.
        full_match_signal = (
            "loose id" if name.startswith("#") and len(tokens) == 1 else "loose"
        )
        return [full_match_signal if is_full_match else "loose fragment"]
    if any(token in CONTENT_WORDS for token in tokens):
        return ["content" if is_full_match else "content fragment"]
    return []
