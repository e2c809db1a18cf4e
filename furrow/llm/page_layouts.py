"""Build labelled training pages for the block labeller, since crawl data is unlabelled.

Labels for real pages are inferred from explicit markup. Synthetic pages cover the other cases:
regions with alternative class names, regions nested in the article, and no semantic markup at all.
"""

from collections.abc import Sequence
from random import Random

import numpy as np

from furrow.llm.html_blocks import REGION_BITS, REGIONS, TAG_BITS, Block, parse_blocks

UNLABELLED = -1

# Prefixes each main-text block of a synthetic page. Stripped before feature extraction.
_MAIN_TEXT_MARKER = "\ue000"

# Typical phrases for each region, followed by class names that do not indicate any region.
_BOILERPLATE_PHRASES = {
    "menu": "Home|News|About us|Contact|Products|Blog|Skip to content|Next page",
    "header": "Welcome to our site|Sign in|The daily source of news",
    "footer": "© All rights reserved.|Privacy policy|Terms of use|Copyright by the publisher.",
    "sidebar": "Related articles|Most read|You may also like|Archives",
    "notice": "We use cookies to improve your experience.|By using this site you accept our cookie policy.",
    "advert": "Advertisement|Sponsored|Buy now and save!|Click here for a special offer",
    "form": "Subscribe to our newsletter|Your email|Search|Log in",
    "sharing": "Share this article|Follow us|Print",
    "comments": "Comments|Leave a reply|Great post, thanks!|Reply",
}
_NEUTRAL_NAMES = "page wrapper container row column inner box grid section text left right top bottom item".split()
_COMMON_WORDS = "the of and to a in is that it for with as was on by".split()


def infer_labels_from_markup(blocks: Sequence[Block]) -> np.ndarray:
    """Label blocks 1 inside an ``article`` element, 0 outside it or in boilerplate, and ``UNLABELLED`` if ambiguous."""
    paths, hints = (
        np.array([getattr(block, name) for block in blocks], np.uint64)
        for name in ("path", "hint")
    )
    boilerplate_bits = sum(REGION_BITS.values()) - REGION_BITS["content"]
    in_article = paths & TAG_BITS["article"] != 0
    is_main_text = in_article & (paths & boilerplate_bits == 0)
    is_boilerplate = ~in_article | (
        hints & (boilerplate_bits - REGION_BITS["header"]) != 0
    )
    return np.select(
        [is_main_text, is_boilerplate & is_main_text.any()], [1, 0], UNLABELLED
    )


def generate_synthetic_page(seed: int) -> tuple[list[Block], np.ndarray]:
    """Generate a page with a random layout and return its blocks and labels."""
    blocks = parse_blocks(_SyntheticPageGenerator(seed).page())
    labels = np.array([_MAIN_TEXT_MARKER in block.text for block in blocks], np.int64)
    return [
        block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
        for block in blocks
    ], labels


class _SyntheticPageGenerator(Random):
    def page(self) -> str:
        has_content_markup = self.random() < 0.65
        boilerplate_prob = self.choice([0.0, 0.2, 0.4, 0.4, 0.6])
        leading_regions = [
            self._region(name, has_content_markup)
            for name in self._some(
                "notice header menu form advert sidebar", boilerplate_prob
            )
        ]
        trailing_regions = [
            self._region(name, has_content_markup)
            for name in self._some(
                "sharing sidebar advert form footer notice", boilerplate_prob
            )
        ]
        comments = self._comments() if self.random() < boilerplate_prob else ""
        nest_comments = self.random() < 0.4
        main_html = (
            self._container(
                self._article() + comments * nest_comments, has_content_markup
            )
            if has_content_markup or self.random() < 0.9
            else ""
        )
        if has_content_markup and self.random() < 0.3:
            main_html = self._element(
                "content", main_html + comments * (not nest_comments)
            )
            comments = ""
        html = "".join(
            [
                *leading_regions,
                main_html,
                comments * (not nest_comments),
                *trailing_regions,
            ]
        ) or self._region("menu", True, 1)
        for _ in range(self.randrange(3)):
            html = self._neutral(html)
        if has_content_markup and self.random() < 0.08:
            html = self.choice(
                ["<form>{}</form>", '<div class="has-sidebar">{}</div>']
            ).format(html)
        return html

    def _article(self) -> str:
        parts = []
        if self.random() < 0.8:
            headline = self._main(self.choice(["h1", "h1", "h2"]), self._words(1, 12))
            parts.append(
                f"<header>{headline}</header>" if self.random() < 0.15 else headline
            )
        paragraph_tag = self.choice(["p", "p", "p", "p", "div", "br"])
        for _ in range(self.choice([1, 1, 2, 3, 5, 8, 12])):
            parts.append(self._main(paragraph_tag, self._prose()))
            if self.random() < 0.25:
                parts.append(self._insert())
            if self.random() < 0.15:
                parts.append(
                    self._region(
                        self.choice(
                            [
                                region
                                for region in _BOILERPLATE_PHRASES
                                if region != "header"
                            ]
                        ),
                        True,
                        1,
                    )
                )
        return "".join(parts)

    def _insert(self) -> str:
        outer_tags, item_tag, max_items = self.choice(
            [
                ("", "h2", 1),
                ("", "h3", 1),
                ("", "h4", 1),
                ("", "pre", 1),
                ("ul", "li", 4),
                ("ol", "li", 4),
            ]
            + [
                ("blockquote", "p", 2),
                ("section", "p", 3),
                ("figure", "figcaption", 1),
                ("dl", "dd", 3),
            ]
            + [("table tr", "td", 4), ("table tr", "th", 3)]
        )
        html = "".join(
            self._main(item_tag, self._words(1, 14))
            for _ in range(self.randint(1, max_items))
        )
        for tag in reversed(outer_tags.split()):
            html = f"<{tag}>{html}</{tag}>"
        return html

    def _region(
        self, region: str, has_content_markup: bool, region_markup_prob: float = 0.7
    ) -> str:
        """Generate boilerplate. If neither it nor the article has semantic markup, only links and wording identify it."""
        has_region_markup = self.random() < (
            region_markup_prob if has_content_markup else 0.3
        )
        use_random_text = (
            has_region_markup or has_content_markup
        ) and self.random() < 0.6

        def generate_line(max_words: int) -> str:
            if use_random_text:
                return self._words(1, max_words) + self.choice(["", "."])
            return self.choice(_BOILERPLATE_PHRASES[region].split("|"))

        if region in ("menu", "sidebar", "sharing") and self.random() < 0.7:
            links = [
                f'<a href="/">{generate_line(6)}</a>' for _ in range(self.randint(1, 6))
            ]
            html = self.choice(
                [
                    " | ".join(links),
                    "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>",
                ]
            )
        else:
            templates = [
                "{}",
                "{}",
                "<p>{}</p>",
                "<p>{}</p>",
                "<h3>{}</h3>",
                '{} <a href="/">More</a>',
            ]
            templates += (
                ["<h1>{}</h1>"] * 3 * (region == "header" and has_region_markup)
            )
            html = " ".join(
                self.choice(templates).format(generate_line(60))
                for _ in range(self.randint(1, 2))
            )
        if region == "sidebar" and has_region_markup and self.random() < 0.15:
            return f"<aside>{self._element('content', html)}</aside>"
        return self._element(region, html) if has_region_markup else self._neutral(html)

    def _comments(self) -> str:
        template = self.choice(
            [
                "{}",
                "<article>{}</article>",
                '<div class="comment">{}</div>',
                "<ol><li>{}</li></ol>",
            ]
            + ['<div class="content">{}</div>', '<article class="comment">{}</article>']
        )
        posts = [
            template.format(f"<p>{self._prose()}</p>")
            for _ in range(self.randint(1, 5))
        ]
        return self._element(
            "comments",
            self.choice(["", "<h2>Comments</h2>", "<h3>Replies</h3>"]) + "".join(posts),
        )

    def _container(self, html: str, has_content_markup: bool) -> str:
        if self.random() < 0.25:
            html = self._neutral(html)
        return (
            self._element("content", html)
            if has_content_markup
            else self.choice([html, self._neutral(html)])
        )

    def _element(self, region: str, html: str) -> str:
        tags, class_names = map(str.split, REGIONS[region])
        if tags and self.random() < 0.55:
            tag = self.choice([tags[0], self.choice(tags)])
            return f"<{tag}>{html}</{tag}>"
        tag = self.choice(["div", "div", "section"])
        prefix = self.choice(["", "", "post", self.choice(_NEUTRAL_NAMES)])
        return f'<{tag} class="{prefix}-{self.choice(class_names)}">{html}</{tag}>'

    def _neutral(self, html: str) -> str:
        div_with_class = f'<div class="{self.choice(_NEUTRAL_NAMES)}">{html}</div>'
        return self.choice(
            [
                div_with_class,
                div_with_class,
                f"<div>{html}</div>",
                f"<table><tr><td>{html}</td></tr></table>",
            ]
        )

    def _main(self, tag: str, text: str) -> str:
        return f"<{tag}>{_MAIN_TEXT_MARKER}{text}</{tag}>"

    def _prose(self) -> str:
        link = f' <a href="/">{self._words(1, 4)}</a>' if self.random() < 0.2 else ""
        return (
            self._words(*self.choice([(1, 8), (8, 40), (8, 40), (30, 200)]))
            + link
            + self.choice("....! ")
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.random())
        common_words = self.choices(_COMMON_WORDS, k=self.randrange(count // 2 + 1))
        return " ".join(
            [*common_words, self.randbytes(3 * (count - len(common_words))).hex(" ", 3)]
        )

    def _some(self, names: str, probability: float) -> list[str]:
        return [name for name in names.split() if self.random() < probability]
