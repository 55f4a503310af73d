"""A small synthetic dataset for training the block classifier when no labelled pages are available.

Each page surrounds an article with random boilerplate, in one of five markup styles: HTML5 semantic elements,
descriptive class names throughout, descriptive class names on only the boilerplate or only the article, or plain
``div`` elements that leave the text as the only signal.
"""

import random

# Articles and boilerplate use disjoint placeholder vocabularies, so a block's label can be derived from its text.
_ARTICLE_WORDS = (
    "river stone morning harbour valley garden letter window winter bridge".split()
)
_BOILERPLATE_WORDS = (
    "home offer login more terms latest follow account contact popular".split()
)

_STYLES = ("sections", "classes", "named furniture", "named article", "bare")


def generate_labelled_pages(
    num_pages: int = 500, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate (HTML, main text) pairs. Blocks in the main text are separated by blank lines."""
    rng = random.Random(seed)
    return [
        _SyntheticPage(rng, _STYLES[i % len(_STYLES)]).page() for i in range(num_pages)
    ]


class _SyntheticPage:
    def __init__(self, rng: random.Random, style: str):
        self._draw = rng
        self._style = style
        self._main_blocks = []
        self._names_article = style not in ("named furniture", "bare")
        self._names_furniture = style not in ("named article", "bare")

    def page(self) -> tuple[str, str]:
        leading_html = self._some(
            [self._notice, self._masthead, self._menu, self._advert, self._stray_line],
            0.6,
        )
        trailing_builders = [
            self._menu,
            self._teasers,
            self._comments,
            self._sidebar,
            self._form,
            self._stray_line,
        ]
        trailing_html = self._some(trailing_builders, 0.6)
        headline = self._main(self._draw.choice(["h1"] * 5 + ["h2"]), 1, 14)
        body = self._article_body()
        layout_weights = {
            self._article(headline + body): 3,
            self._article(f"{headline}<div>{body}</div>"): 1,
            f"<div>{headline}{self._article(body)}</div>": 1,
        }
        (article,) = self._draw.choices(list(layout_weights), layout_weights.values())
        template = self._draw.choice(["<body>{}</body>", "<body><div>{}</div></body>"])
        return template.format(
            leading_html + article + trailing_html + self._footer()
        ), "\n\n".join(self._main_blocks)

    def _some(self, builders: list, probability: float) -> str:
        return "".join(
            build() for build in builders if self._draw.random() < probability
        )

    def _part(self, semantic_tag: str, class_name: str, content: str) -> str:
        if self._style == "sections" and semantic_tag:
            return f"<{semantic_tag}>{content}</{semantic_tag}>"
        return (
            f'<div class="{class_name}">{content}</div>'
            if self._names_furniture
            else f"<div>{content}</div>"
        )

    def _main(
        self, tag: str, min_words: int, max_words: int, link_density: float = 0.0
    ) -> str:
        words = self._draw.choices(
            _ARTICLE_WORDS, k=self._draw.randint(min_words, max_words)
        )
        self._main_blocks.append(" ".join(words))
        num_link_words = round(len(words) * link_density)
        return f'<{tag}><a href="/a">{" ".join(words[:num_link_words])}</a> {" ".join(words[num_link_words:])}</{tag}>'

    def _article(self, content: str) -> str:
        return (
            self._part("article", "post", content)
            if self._names_article
            else f"<div>{content}</div>"
        )

    def _article_body(self) -> str:
        paragraph_tag = self._draw.choice(["p"] * 5 + ["div"])
        weights = {
            lambda: self._main(paragraph_tag, 20, 140): 8,
            lambda: self._main(paragraph_tag, 1, 20): 4,
            lambda: self._main(
                paragraph_tag,
                8,
                80,
                self._draw.uniform(0, 0.8 if self._names_article else 0.4),
            ): 3,
            lambda: self._main("h2", 1, 8) + self._main(paragraph_tag, 20, 90): 1,
            lambda: self._main("blockquote", 5, 40): 0.5,
            lambda: "<ul>"
            + "".join(self._main("li", 1, 14) for _ in range(3))
            + "</ul>": 0.7,
            lambda: "<div>"
            + self._main("h2", 1, 8)
            + self._main(paragraph_tag, 5, 90)
            + "</div>": self._names_furniture,
            lambda: f"<{paragraph_tag}>{self._links(3, ' ')}</{paragraph_tag}>": 0.5,
            lambda: self._link_list(6): 0.3,
            self._advert: 0.5 * self._names_furniture,
            self._sidebar: 0.4 * self._names_furniture,
        }
        body = [
            build()
            for build in self._draw.choices(
                list(weights), weights.values(), k=self._draw.randint(1, 9)
            )
        ]
        trailing_builders = [
            self._menu,
            self._teasers,
            self._footer,
            self._form,
            self._comments,
        ]
        return "".join(body) + self._some(
            trailing_builders, 0.2 * self._names_furniture
        )

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._draw.choices(
                _BOILERPLATE_WORDS, k=self._draw.randint(min_words, max_words)
            )
        )

    def _links(self, max_words: int, separator: str) -> str:
        return separator.join(
            f'<a href="/b">{self._text(1, max_words)}</a>'
            for _ in range(self._draw.randint(2, 6))
        )

    def _link_list(self, max_words: int) -> str:
        return f"<ul><li>{self._links(max_words, '</li><li>')}</li></ul>"

    def _stray_line(self) -> str:
        tag, max_words = (
            (self._draw.choice(["p", "div"]), 120)
            if self._names_article
            else ("div", 20)
        )
        return f"<{tag}>{self._text(2, max_words)}</{tag}>"

    def _notice(self) -> str:
        return self._part(
            "",
            "cookie-notice",
            f'<p>{self._text(8, 40)}</p><a href="/c">{self._text(1, 2)}</a>',
        )

    def _masthead(self) -> str:
        title_template = self._draw.choice(
            ["<h1>{}</h1>", '<h1><a href="/">{}</a></h1>', "<div>{}</div>"]
        )
        return self._part(
            "header",
            "site-header",
            f"{title_template.format(self._text(1, 3))}<p>{self._text(3, 10)}</p>",
        )

    def _menu(self) -> str:
        return self._part(
            "nav",
            "menu",
            self._draw.choice([self._link_list(2), self._links(2, " | ")]),
        )

    def _advert(self) -> str:
        return self._part("", "ad", self._text(2, 100 if self._names_furniture else 20))

    def _teasers(self) -> str:
        return self._part(
            "", "related", f"<h3>{self._text(1, 3)}</h3>{self._link_list(9)}"
        )

    def _comments(self) -> str:
        template = self._draw.choice(
            ['<div><a href="/u">{}</a><p>{}</p></div>', "<div><b>{}</b><p>{}</p></div>"]
        )
        if self._names_article and self._draw.random() < 0.3:
            template = "<p>{}: {}</p>"
        comments = "".join(
            template.format(self._text(1, 2), self._text(3, 120))
            for _ in range(self._draw.randint(1, 5))
        )
        return self._part("", "comments", f"<h3>{self._text(1, 2)}</h3>{comments}")

    def _sidebar(self) -> str:
        about_html = f"<h3>{self._text(1, 3)}</h3><p>{self._text(5, 45)}</p>"
        return self._part("aside", "sidebar", about_html + self._link_list(4))

    def _form(self) -> str:
        return f"<form><p>{self._text(3, 25)}</p><label>{self._text(1, 2)}</label><input name=q></form>"

    def _footer(self) -> str:
        return self._part(
            "footer",
            "footer",
            f"<p>{self._text(4, 30)}</p><p>{self._links(2, ' - ')}</p>",
        )
