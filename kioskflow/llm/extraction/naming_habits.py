"""Classes and ids for synthetic pages, with a realistic mix of descriptive and misleading names."""

import random
import string

from kioskflow.llm.extraction.names import (
    CONTENT_WORDS,
    BOILERPLATE_WORDS,
    WEAK_BOILERPLATE_WORDS,
    STRUCTURAL_WORDS,
)

# Styling-only classes, followed by the prefixes of topic classes and layout modifier classes.
STYLE_CLASSES = (
    """active border-top clearfix flex margin-bottom margin-top padding-top side-padding
    text-center text-dark top-aligned wide""".split()
)
TOPIC_PREFIXES = ("category", "tag", "topic")
MODIFIER_PREFIXES = ("has", "no", "with")

ALL_BOILERPLATE_WORDS = " ".join(BOILERPLATE_WORDS.values()).split()
ALL_WEAK_BOILERPLATE_WORDS = " ".join(WEAK_BOILERPLATE_WORDS.values()).split()


class SiteNamingConvention:
    """Generates one site's classes and ids. Names are space-separated, and ids start with `#`."""

    def __init__(self, rng: random.Random) -> None:
        self._rng = rng
        self.telling = rng.choice((0, 0.7, 1, 1))
        self._styled = rng.choice((0, 0, 0.3, 0.6))

    def of_part(self, section: str) -> str:
        """Return names for the container of a page `section`. They may or may not identify it."""
        if not self._chance(self.telling):
            return self.of_any_box()
        # A second name may contradict the first, as in `story paywall` or `sidebar content`.
        conflicting_name = self._rng.choice(
            ALL_BOILERPLATE_WORDS if section == "content" else CONTENT_WORDS
        )
        has_conflict = self._chance(0.1 if section == "content" else 0.01)
        return f"{self.revealing(section)} {conflicting_name if has_conflict else self.of_style()}"

    def revealing(self, section: str) -> str:
        choice = self._rng.choice
        if section == "content":
            words = [choice(CONTENT_WORDS)]
        else:
            words = [
                choice(
                    (
                        WEAK_BOILERPLATE_WORDS
                        if self._chance(0.25)
                        else BOILERPLATE_WORDS
                    )[section].split()
                )
            ]
        if self._chance(0.4):
            words.insert(
                self._rng.randint(0, 1), choice(STRUCTURAL_WORDS + CONTENT_WORDS)
            )
        elif self._chance(0.25):
            words.insert(self._chance(0.7), self._unknown_word())
        return "#" * self._chance(0.15) + "-".join(words)

    def of_any_box(self) -> str:
        name = self._rng.choice(
            ("", self._unknown_word(), self._rng.choice(STRUCTURAL_WORDS))
        )
        return f"{name} {self.of_style()}"

    def of_style(self) -> str:
        return self._rng.choice(STYLE_CLASSES) if self._chance(self._styled) else ""

    def of_wrapper(self) -> str:
        """Return names for a page-level wrapper, which is often named after just one child."""
        modifier_class = f"{self._rng.choice(MODIFIER_PREFIXES)}-{self._rng.choice(ALL_BOILERPLATE_WORDS)}"
        candidates = "main", "content", modifier_class, "content-sidebar-wrap"
        return self._rng.choice(candidates) if self._chance(0.3) else self.of_any_box()

    def of_topics(self) -> str:
        """Return article topic classes that contain boilerplate keywords, such as `tag-cookies`."""
        words = self._rng.choice((ALL_BOILERPLATE_WORDS, ALL_WEAK_BOILERPLATE_WORDS))
        topics = self._rng.sample(words, self._rng.choice((0, 0, 0, 1, 2)))
        return " ".join(
            f"{self._rng.choice(TOPIC_PREFIXES)}-{topic}" for topic in topics
        )

    def of_heading(self) -> str:
        keyword = self._rng.choice(ALL_BOILERPLATE_WORDS)
        return f"#{keyword}" if self._chance(0.3) else self.of_section()

    def of_section(self) -> str:
        """Return an id that mimics a heading slug, or generic container names."""
        words = [
            (
                self._rng.choice(ALL_WEAK_BOILERPLATE_WORDS)
                if self._chance(0.6)
                else self._unknown_word()
            )
        ]
        if self._chance(0.5):
            words.insert(self._rng.randint(0, 1), self._unknown_word())
        return "#" + "-".join(words) if self._chance(0.7) else self.of_any_box()

    def _unknown_word(self) -> str:
        return "x" + "".join(self._rng.choices(string.ascii_lowercase, k=2))

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
