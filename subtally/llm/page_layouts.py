"""Synthetic pages in common layouts, for training the extractor when no labeled pages exist."""

from random import Random

from subtally.llm.dom import MAIN_TEXT_ATTRIBUTE


class _LayoutGenerator:
    """Generates random HTML fragments. Words are filler, since only length and punctuation matter."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def prose(self, max_words: int) -> str:
        count = self.random.randint(
            1, self.random.choice([max_words, max_words, max(1, max_words // 8)])
        )
        words = self.random.choices(
            ["of", "words", "sentence", "so,", "end."], [4, 5, 4, 1, 1], k=count
        )
        return " ".join(words)

    def some(self, make_fragment, min_count: int, max_count: int) -> str:
        return "".join(
            make_fragment() for _ in range(self.random.randint(min_count, max_count))
        )

    def box(self, content: str, tags: str, css_classes: str) -> str:
        """Wrap ``content`` in one of ``tags``, or in a ``div`` with one of ``css_classes``."""
        if tags and self.random.random() < 0.6:
            tag = self.random.choice(tags.split())
            return f"<{tag}>{content}</{tag}>"
        return f'<div class="{self.random.choice(css_classes.split())}">{content}</div>'

    def links(self) -> str:
        template = self.random.choice(["<li><a>{}</a></li>", "<a>{}</a> "])
        items = self.some(lambda: template.format(self.prose(5)), 1, 9)
        return f"<ul>{items}</ul>" if template.startswith("<li") else items

    def menu(self) -> str:
        return self.box(
            self.links(), "nav nav div", "menu breadcrumb main-nav share related plain"
        )

    def notice(self) -> str:
        content = self.random.choice(["{}", "<p>{}</p>"]).format(self.prose(40))
        return self.box(
            content, self.random.choice(["", "", "aside form"]), "ad cookie post-promo"
        )

    def comments(self) -> str:
        def make_comment() -> str:
            return self.box(
                f"<p>{self.prose(80)}</p>", "article li div", "comment comment-body"
            )

        return self.box(
            f"<h3>{self.prose(3)}</h3>{self.some(make_comment, 1, 6)}", "", "comments"
        )

    def passage(self, max_words: int) -> str:
        tag = self.random.choices(["p", "h2", "div", "ul", "table"], [14, 2, 1, 1, 1])[
            0
        ]
        content = self.prose(10 if tag == "h2" else max_words)
        if tag in ("ul", "table"):
            template = (
                "<li>{}</li>" if tag == "ul" else "<tr><td>{0}</td><td>{0}</td></tr>"
            )
            content = self.some(lambda: template.format(self.prose(12)), 1, 4)
        elif self.random.random() < 0.15:
            content += f" <a>{self.prose(4)}</a>"
        return f"<{tag} {MAIN_TEXT_ATTRIBUTE}>{content}</{tag}>"

    def maybe(self, content: str, probability: float) -> str:
        return content if self.random.random() < probability else ""

    def article(self) -> str:
        max_words = self.random.choice([8, 60, 150, 150])
        max_passages = self.random.choice([1, 4, 12, 24])
        body = self.some(
            lambda: self.passage(max_words) + self.maybe(self.notice(), 0.08),
            1,
            max_passages,
        )
        title = f"<h1 {MAIN_TEXT_ATTRIBUTE}>{self.prose(12)}</h1>"
        title = self.maybe(f"<header>{title}</header>", 0.1) or self.maybe(title, 0.85)
        body = (
            self.maybe(self.box(body, "section", "entry-content plain"), 0.25) or body
        )
        content = (
            title
            + body
            + self.maybe(self.menu(), 0.15)
            + self.maybe(self.comments(), 0.15)
        )
        return self.box(content, "article article main", "post content plain")

    def page(self) -> str:
        if self.random.random() < 0.08:
            return self.some(lambda: self.passage(40), 1, 3)
        if self.random.random() < 0.08:
            return self.article()
        sidebar = self.box(
            f"<p>{self.prose(50)}</p>{self.links()}", "aside", "sidebar widget"
        )
        header = self.box(
            f"<h1>{self.prose(4)}</h1>{self.maybe(self.menu(), 0.5)}",
            "header",
            "header",
        )
        footer = self.random.choice(["{}", "<p>{}</p>"]).format(self.prose(25))
        body = self.maybe(self.article(), 0.95) + self.maybe(self.comments(), 0.3)
        body += self.maybe(sidebar, 0.4)
        parts = [
            self.maybe(header, 0.5),
            self.maybe(self.menu(), 0.8),
            self.some(self.notice, 0, 2),
            self.maybe(self.box(body, "div", "content plain has-sidebar"), 0.4) or body,
            self.maybe(
                self.box(footer + self.maybe(self.links(), 0.3), "footer", "footer"),
                0.9,
            ),
        ]
        return self.maybe(f"<div>{''.join(parts)}</div>", 0.3) or "".join(parts)


def generate_annotated_layouts(count: int = 600) -> list[str]:
    """Deterministically generate ``count`` HTML pages with their main text labeled."""
    return [_LayoutGenerator(seed).page() for seed in range(count)]
