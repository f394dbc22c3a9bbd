"""Synthetic labelled HTML pages in common layouts, used to train the block classifier.

Pages come in four styles: semantic tags, descriptive class names, plain divs without classes, and no
containers. The words are placeholders, since the features depend only on word counts and context.
"""

from collections.abc import Callable
from itertools import count
from random import Random

_MARKED_STYLES = ("semantic", "named")
_STYLES = (*_MARKED_STYLES, "nameless", "flat")


class _PageGenerator:
    """Generates one HTML page and records the text blocks that belong to its article."""

    def __init__(self, style: str, rng: Random) -> None:
        self.style = style
        self.rng = rng
        self.article = []
        self._serial = count()
        self.paragraph_tag = rng.choice(("p", "div"))
        self.clutter = rng.choice((0.15, 0.5, 0.9))

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            [f"w{next(self._serial)}"] * self.rng.randint(min_words, max_words)
        )

    def some(
        self, make_fragment: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            make_fragment() for _ in range(self.rng.randint(min_count, max_count))
        )

    def box(self, tag: str, css_class: str, content: str) -> str:
        if self.style == "flat":
            return content
        if self.style == "semantic" and tag != "div":
            return f"<{tag}>{content}</{tag}>"
        return (
            f"<div>{content}</div>"
            if self.style == "nameless"
            else f'<div class="{css_class}">{content}</div>'
        )

    def kept(
        self, tag: str, min_words: int, max_words: int, link_words: int = 0
    ) -> str:
        plain_text = self.words(min_words, max_words)
        link_text = self.words(link_words, link_words)
        self.article.append(f"{plain_text} {link_text}".strip())
        tag = self.paragraph_tag if tag == "p" else tag
        return f"<{tag}>{plain_text} <a>{link_text}</a></{tag}>"

    def links(self, max_words: int) -> str:
        tag = self.rng.choice(("li", "li", self.paragraph_tag))
        items = self.some(
            lambda: f"<{tag}><a>{self.words(1, max_words)}</a></{tag}>", 3, 7
        )
        return f"<ul>{items}</ul>" if tag == "li" else items

    def maybe(self, fragment: str, enabled: bool = True) -> str:
        return fragment if enabled and self.rng.random() < self.clutter else ""

    def advert(self) -> str:
        return self.box(
            "div", "ad", f"<div>{self.words(1, self.rng.choice((14, 60)))}</div>"
        )

    def aside(self) -> str:
        """Generate boilerplate for use in or next to the article. In marked styles, it may resemble prose."""
        buttons = self.some(lambda: f"<a>{self.words(1, 2)}</a> ", 2, 4)
        variants = [
            self.advert(),
            self.box("div", "ad", f"<div><a>{self.words(2, 14)}</a></div>"),
            self.box("div", "share", f"<div>{buttons}</div>"),
            self.box("aside", "related", self.links(9)),
        ]
        if self.style in _MARKED_STYLES:
            tags = self.rng.choices(("div", "p", "h3"), k=self.rng.randint(1, 4))
            text = "".join(
                f"<{tag}>{self.words(1, self.rng.choice((10, 40, 200)))}</{tag}>"
                for tag in tags
            )
            variants += [
                self.box("aside", "promo", text),
                self.box("form", "newsletter", text),
                self.comment(),
            ]
        return self.rng.choice(variants)

    def between_paragraphs(self, make_fragment: Callable[[], str]) -> str:
        return self.kept("p", 5, 90) + make_fragment() + self.kept("p", 5, 90)

    def passage(self) -> str:
        builder_weights = {
            lambda: self.kept("p", 20, 150, self.rng.choice((0, 0, 3))): 10,
            lambda: self.kept("p", 1, 19): 6,
            lambda: self.kept("p", 2, 8, self.rng.randint(1, 4)): 2,
            lambda: self.between_paragraphs(
                lambda: self.kept("p", 0, 0, self.rng.randint(1, 9))
            ): 1,
            lambda: self.kept("h2", 1, 7): 2,
            lambda: f"<ul>{self.some(lambda: self.kept('li', 1, 14), 2, 4)}</ul>": 1,
            self.aside: 4,
        }
        if self.style in _MARKED_STYLES:
            builder_weights[
                lambda: f"<table><tr>{self.some(lambda: self.kept('td', 1, 6), 2, 4)}</tr></table>"
            ] = 1
            builder_weights[lambda: self.kept("div", 1, 60)] = 1
            sponsored_link = self.box(
                "div", "sponsored", f"<p><a>{self.words(1, 9)}</a></p>"
            )
            builder_weights[lambda: self.between_paragraphs(lambda: sponsored_link)] = 1
        return self.rng.choices(list(builder_weights), list(builder_weights.values()))[
            0
        ]()

    def comment(self) -> str:
        return self.box(
            "div",
            "comment",
            f"<div><a>{self.words(1, 2)}</a></div><p>{self.words(3, 60)}</p>",
        )

    def story(self) -> str:
        headline = self.kept("h1", 1, 14) if self.rng.random() < 0.5 else ""
        if self.style in _MARKED_STYLES:
            body = self.kept("p", 1, self.rng.choice((8, 160))) + self.some(
                self.passage, 0, 12
            )
        else:
            body = self.kept("p", 60, 160) + self.some(self.passage, 2, 12)
        body += self.some(self.advert, 0, 1)
        if self.rng.random() < 0.3:
            return headline + self.box("article", "post", body)
        return self.box("article", "post", headline + body)

    def page(self) -> str:
        # Flat pages have no containers, so boilerplate prose would differ from the article only in wording.
        allow_prose = self.style != "flat"
        about = self.maybe(
            f"<h3>{self.words(1, 3)}</h3><p>{self.words(8, 50)}</p>", allow_prose
        )
        sections = (
            self.maybe(
                self.box("div", "cookie-notice", f"<p>{self.words(10, 45)}</p>"),
                allow_prose,
            ),
            self.maybe(self.box("header", "header", f"<div>{self.words(1, 6)}</div>")),
            self.maybe(
                self.box("header", "header", f"<h1>{self.words(1, 9)}</h1>"),
                self.style in _MARKED_STYLES,
            ),
            self.maybe(self.box("nav", "menu", self.links(2))),
            self.maybe(self.aside()),
            self.story(),
            self.maybe(
                self.box("div", "comments", self.some(self.comment, 0, 4)), allow_prose
            ),
            self.maybe(self.box("aside", "sidebar", about + self.links(7))),
            self.maybe(
                self.box(
                    "footer",
                    "footer",
                    f"<div>{self.words(3, 18)} <a>{self.words(0, 2)}</a></div>",
                )
            ),
        )
        return f"<html><body>{''.join(sections)}</body></html>"


def generate_labelled_pages(
    n_pages: int = 600, seed: int = 42
) -> list[tuple[str, str]]:
    """Generate synthetic (html, main text) training pairs."""
    rng = Random(seed)
    generators = (
        _PageGenerator(_STYLES[i % len(_STYLES)], rng) for i in range(n_pages)
    )
    return [
        (generator.page(), "\n".join(generator.article)) for generator in generators
    ]
