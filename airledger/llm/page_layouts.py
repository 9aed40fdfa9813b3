"""Generate labelled pages in common site layouts, as training data when no hand-labelled pages are available.

The pages are synthetic and use placeholder text, since the model only uses markup and text length.
"""

from random import Random

from airledger.llm.page_trees import LABEL_ATTRIBUTE

# Common CSS class names for each page component.
_CLASS_NAMES = {
    "menu": "nav navbar navigation menu main-menu breadcrumb pagination tags toc links".split(),
    "header": "header site-header masthead topbar banner branding".split(),
    "footer": "footer site-footer page-footer copyright legal contentinfo bottom".split(),
    "sidebar": "sidebar side widget related related-posts recommended popular complementary rail share social".split(),
    "notice": "cookie cookie-banner consent notice alert popup modal gdpr disclaimer paywall newsletter "
    "subscribe".split(),
    "advert": "ad ads advert advertisement ad-slot adsbygoogle sponsor sponsored promo promotion".split(),
    "form": "search login signup contact-form form".split(),
    "comments": "comments comment-list discussion replies responses reviews disqus user-comments".split(),
    "content": "content main main-content article article-body post post-content entry entry-content story "
    "text".split(),
    "neutral": "wrapper container page row col inner box block section layout grid".split(),
    "inline": "highlight emphasis link external term name date price note math keyword comment string".split(),
}
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


class _PageGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        # Sites may use descriptive class names, semantic tags, both or neither.
        self.naming, self.tagging = self.random.choice(
            [(1, 1), (1, 1), (1, 0), (1, 0), (0.3, 1), (0, 0)]
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        return "word " * round(
            min_words * (max_words / min_words) ** self.random.random()
        )

    def some(self, factory, min_count: int, max_count: int) -> str:
        return "".join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def link(self) -> str:
        return f'<a href="/">{self.words(1, 5)}</a>'

    def links(self) -> str:
        if self.chance(0.3):
            return self.some(self.link, 2, 7)
        return f"<ul>{self.some(lambda: f'<li>{self.link()}</li>', 2, 7)}</ul>"

    def span(self) -> str:
        tag = self.random.choice(["span", "span", "a", "ins"])
        component = self.random.choice(["inline", "inline", "advert"])
        attribute = f'class="{self.random.choice(_CLASS_NAMES[component])}"'
        if component == "advert":
            attribute = (
                f'{"hidden" if self.chance(0.2) else attribute} {LABEL_ATTRIBUTE}="0"'
            )
        return f"<{tag} {attribute}>{self.words(1, 8)}</{tag}>"

    def paragraph(self) -> str:
        return f"<p>{self.words(1, 150)}{self.link() * self.chance(0.2)}{self.span() * self.chance(0.2)}</p>"

    def wrap(self, inner_html: str) -> str:
        class_attribute = (
            f' class="{self.random.choice(_CLASS_NAMES["neutral"])}"' * self.chance(0.7)
        )
        return (
            f"<div{class_attribute}>{inner_html}</div>"
            if self.chance(0.3)
            else inner_html
        )

    def comment(self) -> str:
        tag = self.random.choice(["div", "div", "li", "article"])
        class_attribute = ' class="comment"' * self.chance(0.6)
        return f"<{tag}{class_attribute}><b>{self.link()}</b>{self.some(self.paragraph, 1, 3)}</{tag}>"

    def clutter(self, component: str, inside: bool = False) -> str:
        use_semantic_tag = component in _SEMANTIC_TAGS and self.chance(self.tagging)
        tag = (
            _SEMANTIC_TAGS[component]
            if use_semantic_tag
            else self.random.choice(["div", "div", "section"])
        )
        has_class_or_id = (
            self.chance(self.naming * 0.6)
            or tag in ("div", "section")
            and (inside or self.naming or self.tagging)
        )
        attribute = (
            f' {self.random.choice(["class", "id"])}="{self.random.choice(_CLASS_NAMES[component])}"'
            if has_class_or_id
            else ""
        )
        text = self.words(2, 60 if has_class_or_id or tag != "div" else 15)
        blurb = f"<p>{text}</p>" if self.chance(0.5) else text
        inner_html = {
            "menu": self.links(),
            "header": self.random.choice(
                [
                    f"<h1>{self.link()}</h1>",
                    f"<h1>{self.words(1, 4)}</h1>" * bool(self.naming),
                    blurb,
                ]
            ),
            "footer": blurb + self.links() * self.chance(0.5),
            "sidebar": f"<h3>{self.words(1, 3)}</h3>"
            + self.links() * self.chance(0.7)
            + blurb * self.chance(0.6),
            "notice": blurb + "<button>word</button>" * self.chance(0.5),
            "advert": self.random.choice([blurb, blurb, self.link()]),
            "form": f"<label>{self.words(1, 4)}</label><input><button>word</button>"
            + blurb * self.chance(0.5),
            "comments": f"<h3>{self.words(1, 2)}</h3>" * self.chance(0.6)
            + self.some(self.comment, 1, 6),
        }[component]
        if component == "comments" and not has_class_or_id:
            attribute = ' id="comments"'
        if component == "notice" and self.chance(0.15):
            attribute = " hidden"
        return (
            f'<{tag}{attribute} {LABEL_ATTRIBUTE}="0">{self.wrap(inner_html)}</{tag}>'
        )

    def around(self, components: str, probability: float) -> str:
        return "".join(
            self.clutter(component)
            for component in components.split()
            if self.chance(probability)
        )

    def block(self) -> str:
        if self.chance(0.6):
            return self.paragraph()
        if self.chance(0.3):
            return self.clutter(
                self.random.choice("advert advert sidebar notice form menu".split()),
                inside=True,
            )
        items = self.some(lambda: f"<li>{self.words(1, 20)}</li>", 2, 4)
        table_rows = self.some(
            lambda: f"<tr><th>word</th><td>{self.words(1, 6)}</td></tr>", 1, 3
        )
        text = self.words(2, 60)
        level = self.random.randint(2, 4)
        list_tag = self.random.choice(["ul", "ol"])
        blocks = [
            f"<h{level}>{self.words(1, 8)}</h{level}>",
            f"<{list_tag}>{items}</{list_tag}>",
            f"<table>{table_rows}</table>",
        ]
        blocks += [f"<{tag}>{text}</{tag}>" for tag in ("blockquote", "pre", "div")] + [
            f"<p>{self.link()}</p>"
        ]
        blocks += [
            f"<figure><figcaption>{text}</figcaption></figure>",
            f"<section>{self.paragraph()}</section>",
            text,
        ]
        return self.random.choice(blocks)

    def article(self) -> str:
        headline = f"<h1>{self.words(1, 14)}</h1>" * self.chance(0.85)
        headline = (
            f"<header>{headline}</header>"
            if headline and self.tagging and self.chance(0.15)
            else headline
        )
        has_markup_hints = self.naming or self.tagging
        body = self.some(self.paragraph, 1 if has_markup_hints else 3, 3)
        body += self.some(self.block, 0, self.random.choice([0, 4, 10]))
        trailing_boilerplate = "".join(
            self.clutter(component, inside=True)
            for component in ("footer", "comments")
            if self.chance(0.15)
        )
        tag = (
            self.random.choice(["article", "article", "main"])
            if self.chance(self.tagging * 0.9)
            else "div"
        )
        class_attribute = f' class="{self.random.choice(_CLASS_NAMES["content"])}"'
        class_attribute *= self.chance(self.naming * (0.4 + 0.6 * (tag == "div")))
        return f'<{tag}{class_attribute} {LABEL_ATTRIBUTE}="1">{headline}{self.wrap(body)}{trailing_boilerplate}</{tag}>'

    def page(self) -> str:
        if self.chance(0.1):
            body = (
                self.some(self.paragraph, 1, 4)
                if self.chance(0.7)
                else self.words(1, 100)
            )
            menu = self.clutter("menu", inside=True) * self.chance(0.3)
            return f'<html><body {LABEL_ATTRIBUTE}="1">{body}{menu}</body></html>'
        if self.chance(0.05):
            article_body = self.wrap(self.wrap(self.some(self.paragraph, 1, 2)))
            return f'<html><body><article {LABEL_ATTRIBUTE}="1">{article_body}</article></body></html>'
        main_section = (
            self.article() + self.around("comments sidebar", 0.3)
            if self.chance(0.85)
            else ""
        )
        if self.tagging and "<main" not in main_section and self.chance(0.3):
            main_section = f"<main>{main_section}</main>"
        before = self.around("notice header menu advert", 0.6)
        after = self.around("sidebar advert form footer", 0.55)
        return f"<html><head></head><body>{self.wrap(before + self.wrap(main_section) + after)}</body></html>"


def generate_labelled_layouts(count: int = 800, seed: int = 0) -> list[str]:
    """Generate ``count`` labelled pages, deterministically for a given ``seed``."""
    return [_PageGenerator(seed * count + i).page() for i in range(count)]
