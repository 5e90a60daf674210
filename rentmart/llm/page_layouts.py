"""Generate training pages for the block labeller without manual annotation.

Crawled pages that mark their article with semantic tags are labelled from their markup. A model
trained on those alone would learn only the tags, so their words are also used to generate random
layouts with known labels. These use semantic tags, descriptive class names, or neither.
"""

from __future__ import annotations

import html
from random import Random

from rentmart.llm.html_blocks import PATH_BITS, PATH_CUES, Block, extract_leaf_blocks

LabelledPage = tuple[list[Block], list[bool]]

_ARTICLE_MASK = PATH_BITS["article"] | PATH_BITS["main"]
_SEMANTIC_TAGS = {
    "is_menu": "nav",
    "is_header": "header",
    "is_footer": "footer",
    "is_sidebar": "aside",
    "is_form": "form",
}
_BOILERPLATE_MASK = sum(
    PATH_BITS[name] for name in {*_SEMANTIC_TAGS.values(), *PATH_CUES} - {"is_content"}
)
# Prepended to each block of a synthetic article and removed after the page is parsed.
_MARKER = "\ue000"
_BOILERPLATE_PHRASES = {
    "is_footer": ("© 2020 All rights reserved.", "Copyright · Privacy · Terms"),
    "is_notice": (
        "We use cookies on this site.",
        "By continuing you accept our privacy policy.",
    ),
    "is_advert": ("Advertisement", "Sponsored:", "Buy now!"),
    "is_form": ("Subscribe to our newsletter", "Sign in", "Share this"),
    "is_comment": ("Comments", "3 comments", "Leave a reply"),
    "is_sidebar": ("Related", "Most read", "About us"),
}


def label_from_markup(blocks: list[Block]) -> LabelledPage | None:
    """Label article blocks from their semantic tags, or return None if none are found."""

    def is_article(path: int) -> bool:
        return bool(
            path & _ARTICLE_MASK
            and (path & PATH_BITS["h1"] or not path & _BOILERPLATE_MASK)
        )

    labels = [is_article(block.path) for block in blocks]
    return (blocks, labels) if any(labels) else None


def generate_synthetic_page(words: list[str], rng: Random) -> LabelledPage:
    """Generate a random labelled page, sampling article and boilerplate text from ``words``."""
    blocks = extract_leaf_blocks(_LayoutGenerator(words or ["text"], rng).page())
    labels = [_MARKER in block.text for block in blocks]
    for block in blocks:
        block.text = block.text.replace(_MARKER, "")
    return blocks, labels


class _LayoutGenerator:
    def __init__(self, words: list[str], rng: Random) -> None:
        self._words = words
        self._random = rng
        self._style = rng.choices(("semantic", "named", "bare"), (4, 3, 4))[0]
        # An <article> tag can also be the only cue on a page with no other semantic markup.
        self._tags_article = self._chance(
            {"semantic": 0.85, "named": 0, "bare": 0.35}[self._style]
        )

    def page(self) -> str:
        if self._chance(0.06):
            return self._article() if self._chance(0.4) else "".join(self._story())
        main_parts = [
            *self._some(is_sidebar=0.2, is_advert=0.3, is_menu=0.15),
            "" if self._style != "bare" and self._chance(0.06) else self._article(),
            *self._some(is_comment=0.4, is_sidebar=0.4, is_advert=0.2, is_form=0.2),
        ]
        if self._chance(0.12):
            main_parts = [
                "<table><tr>",
                *(f"<td>{part}</td>" for part in main_parts),
                "</tr></table>",
            ]
        elif self._chance(0.4):
            main_parts = [self._box("is_content", "".join(main_parts), "main")]
        header_parts = self._some(is_notice=0.25, is_header=0.6, is_menu=0.7)
        page = "".join(
            [
                *header_parts,
                *main_parts,
                *self._some(is_footer=0.85),
                *self._some(is_notice=0.15),
            ]
        )
        # Some sites wrap the whole page in a form, or in a container named after one section.
        wrappers = ("", "<div>", "<form>", '<div class="has-sidebar">')
        return "<html><body>" + self._random.choices(wrappers, (30, 12, 1, 1))[0] + page

    def _article(self) -> str:
        parts = self._story()
        for boilerplate in self._some(
            is_advert=0.25, is_sidebar=0.1, is_form=0.08, is_notice=0.05
        ):
            if self._style != "bare" or boilerplate.count("<a ") > 1:
                parts.insert(self._random.randint(1, len(parts)), boilerplate)
        body = "".join(parts)
        headline = f"<h1>{_MARKER}{self._text(1, 12)}</h1>" * self._chance(0.85)
        headline = headline.replace("h1>", "h2>") if self._chance(0.12) else headline
        headline = self._box("is_header", headline) if self._chance(0.15) else headline
        body = self._box("is_content", body, "section") if self._chance(0.25) else body
        trailing_parts = self._some(is_comment=0.2, is_footer=0.15, is_form=0.1) * (
            self._style != "bare"
        )
        article_html = "".join([headline, body, *trailing_parts])
        if self._tags_article:
            return f"<article>{article_html}</article>"
        return (
            article_html
            if self._chance(0.15)
            else self._box("is_content", article_html)
        )

    def _story(self) -> list[str]:
        paragraph_template = self._random.choices(
            ("<p>{}</p>", "<div>{}</div>", "{}<br>"), (8, 2, 1)
        )[0]
        extra_templates = (
            "<h2>{}</h2>",
            "<h3>{}</h3>",
            "<blockquote>{}</blockquote>",
            "<pre>{}</pre>",
        )
        extra_templates += (
            "<ul><li>{}<li>{}<li>{}</ul>",
            "<table><tr><td>{}<td>{}<tr><td>{}<td>{}</table>",
        )
        extra_templates += (
            "<figure><figcaption>{}</figcaption></figure>",
            "<dl><dt>{}<dd>{}</dl>",
        )
        extra_templates += (
            "<blockquote><p>{}</p></blockquote>",
            "<section><h2>{}</h2><p>{}</section>",
        )
        extra_probability = self._random.choice((0, 0.15, 0.3))
        longest = self._random.choice((20, 80, 160))
        parts = []
        for _ in range(self._random.choice((1, 2, 3, 4, 6, 9, 14))):
            parts.append(paragraph_template.format(self._paragraph(longest)))
            if self._chance(extra_probability):
                parts.append(
                    self._random.choice(extra_templates).format(
                        *map(self._paragraph, [14] * 4)
                    )
                )
        return parts

    def _paragraph(self, longest: int) -> str:
        text = _MARKER + self._text(1, 4 if self._chance(0.1) else longest)
        return (
            f"{text} {self._link(4)} {self._text(1, 9)}" if self._chance(0.15) else text
        )

    def _some(self, **probabilities: float) -> list[str]:
        """Generate each kind of boilerplate with its given probability, in random order."""
        kinds = [
            kind
            for kind, probability in probabilities.items()
            if self._chance(probability)
        ]
        self._random.shuffle(kinds)
        return [self._box(kind, self._furniture(kind)) for kind in kinds]

    def _furniture(self, kind: str) -> str:
        choice = self._random.choice
        phrase = choice(_BOILERPLATE_PHRASES.get(kind, ("",))) * self._chance(0.6)
        line = choice(("{}", "<p>{}</p>")).format(
            f"{phrase} {self._text(1, choice((8, 25)))}"
        )
        heading = choice(("", "<h2>{}</h2>", "<h3>{}</h3>")).format(
            phrase or self._text(1, 3)
        )
        if kind == "is_menu":
            return self._links(2)
        if kind == "is_header":
            site_name = choice((line, self._link(3), f"<h1>{self._link(3)}</h1>"))
            return site_name + choice(("", self._links(2)))
        if kind == "is_sidebar":
            links = self._links(8)
            return heading + choice((links, links + line, self._posts("<p>{1}</p>")))
        if kind == "is_comment":
            templates = (
                "<div><b>{}</b><p>{}</p></div>",
                "<div><p>{}</p><p>{}</p></div>",
                "<li>{} {}",
            )
            article_like_templates = (
                "<article><h4>{}</h4><p>{}</article>",
                "<p>{1}</p>",
            )
            if self._style == "bare":
                article_like_templates = article_like_templates[1:] * self._tags_article
            return heading + self._posts(choice(templates + article_like_templates))
        if kind == "is_form":
            return (
                f"<form>{line}<input></form>"
                if self._chance(0.7)
                else line + self._links(1)
            )
        return line + choice(("", "", " " + self._link(3), self._links(2)))

    def _posts(self, template: str) -> str:
        count = self._random.randint(1, 5)
        return "".join(
            template.format(self._text(1, 3), self._text(3, 70)) for _ in range(count)
        )

    def _links(self, longest: int) -> str:
        links = [self._link(longest) for _ in range(self._random.randint(1, 6))]
        return (
            " | ".join(links)
            if self._chance(0.35)
            else "<li>".join(["<ul>", *links]) + "</ul>"
        )

    def _link(self, longest: int) -> str:
        return f'<a href="/">{self._text(1, longest)}</a>'

    def _box(self, kind: str, inner_html: str, semantic_tag: str | None = None) -> str:
        tag = semantic_tag or _SEMANTIC_TAGS.get(kind)
        if self._style == "semantic" and tag and self._chance(0.9):
            has_class_name = self._chance(0.2)
        else:
            tag = self._random.choices(("div", "section"), (9, 1))[0]
            has_class_name = self._style != "bare" and (
                kind != "is_content" or self._chance(0.7)
            )
        class_name = self._random.choice(PATH_CUES[kind].split()) * has_class_name
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _text(self, shortest: int, longest: int) -> str:
        start = self._random.randrange(len(self._words))
        n_words = self._random.randint(shortest, longest)
        words = (
            self._words[(start + offset) % len(self._words)]
            for offset in range(n_words)
        )
        return html.escape(" ".join(words).replace(_MARKER, "-")) + "." * self._chance(
            n_words / 20
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
