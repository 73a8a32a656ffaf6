"""Generate a small training set of labelled pages in common layouts for the block classifier.

The pages are synthetic and use placeholder words, since the classifier sees only word counts, link
density and markup context. Real pages labelled with their main text can replace or supplement them.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.reshape import create_small_dataframe

N_PAGES = 240


def generate_example_pages(spark: SparkSession) -> DataFrame:
    """Return `N_PAGES` deterministic synthetic pages with `html` and `main_text` columns."""
    pages = [
        _ExamplePage(Random(seed), is_marked=seed % 2 == 0).build()
        for seed in range(N_PAGES)
    ]
    return create_small_dataframe(
        spark, pages, "html string, main_text string"
    ).coalesce(1)


class _ExamplePage:
    """Builder for a page with an article surrounded by boilerplate.

    The article is wrapped in `<article>` or `<main>` if `is_marked`, otherwise in a plain `<div>`.
    """

    def __init__(self, rng: Random, is_marked: bool):
        self._random, self._is_marked = rng, is_marked

    def build(self) -> tuple[str, str]:
        article_html, lines = self._story()
        before = [self._menu(), self._notice(), self._small_print()]
        after = [
            self._menu(),
            self._notice(),
            self._comments(),
            self._form(),
            self._small_print(),
        ]
        parts = [*self._some(before), article_html, *self._some(after)]
        return f"<html><body>{''.join(parts)}</body></html>", "\n".join(lines)

    def _story(self) -> tuple[str, list[str]]:
        rng = self._random
        lines = [self._words("headline", 1, 14)]
        parts = [f"<h1>{lines[0]}</h1>"]
        for index in range(rng.randint(1, 9)):
            is_short = rng.random() < 0.4 and (self._is_marked or index % 3 == 1)
            text = self._words("story", *((1, 15) if is_short else (16, 120)))
            link = self._words("source", 1, 5) if rng.random() < 0.3 else ""
            parts.append(f'<p>{text} <a href="/">{link}</a></p>')
            lines.append(f"{text} {link}".strip())
            if rng.random() < 0.1:
                parts.append(self._notice())
        parts += self._some([self._menu(), self._comments(), self._form()], share=0.2)
        tag = rng.choice(["article", "main"]) if self._is_marked else "div"
        return f"<{tag}>{''.join(parts)}</{tag}>", lines

    def _menu(self) -> str:
        max_words = self._random.choice([2, 10])
        links = [
            self._words("link", 1, max_words) for _ in range(self._random.randint(2, 6))
        ]
        items = "".join(f'<li><a href="/">{link}</a></li>' for link in links)
        tag = self._random.choice(["nav", "aside", "header", "footer", "div", "div"])
        return f"<{tag}><ul>{items}</ul></{tag}>"

    def _notice(self) -> str:
        css_class = self._random.choice(
            ["ad", "cookie-notice", "sidebar", "promo", "footer"]
        )
        return f'<div class="{css_class}">{self._words("notice", 1, 60)}</div>'

    def _comments(self) -> str:
        texts = [
            self._words("comment", 1, 120) for _ in range(self._random.randint(1, 3))
        ]
        return f'<section id="comments"><p>{"</p><p>".join(texts)}</p></section>'

    def _form(self) -> str:
        return f"<form><label>{self._words('label', 1, 8)}</label><button>send</button></form>"

    def _small_print(self) -> str:
        """Generate boilerplate with no identifying markup. It can be long only if `is_marked`."""
        text = self._words("print", 1, 120 if self._is_marked else 8)
        link = f'<div><a href="/">{self._words("link", 1, 10)}</a></div>'
        return (
            f"<div>{text}</div>"
            if self._is_marked
            else f"{link}<div>{text}</div>{link}"
        )

    def _some(self, parts: list[str], share: float = 0.6) -> list[str]:
        shuffled = self._random.sample(parts, len(parts))
        return [part for part in shuffled if self._random.random() < share]

    def _words(self, word: str, min_words: int, max_words: int) -> str:
        return " ".join([word] * self._random.randint(min_words, max_words))
