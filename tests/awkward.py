"""Small synthetic test tables containing edge cases and deliberately malformed records.

Text values are random combinations of hard-to-parse fragments. Most tables are skewed, with a
third of their rows sharing one key.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from xml.sax.saxutils import escape

BASE_URL = "https://wiki.example.org/wiki/"

TITLES = [
    *(
        f"{name} national football team"
        for name in "Ana Bo Cé Dun Eli Fay Gus Hal Ivo Jo".split()
    ),
    *(f"{year} FIFA World Cup" for year in range(1950, 1990, 4)),
    *("FIFA World Cup", "Cup", "C++", "100% Cup", "a b", "a_b", "Z", "🏆", ""),
    *(f"Category:{name}" for name in ("Football", "Teams", "Cups", "Old", "Music")),
]
WORDS = (
    "cup cup cup cups Cup world world final finals team team's teams goal the of and a thou thor "
    "élan ÉLAN F.C. 3.5 1950 1984 win winner winning 球 𝐀𝐁 ﬁn half_time teem tea go ponies"
).split()
FACT_SENTENCES = (
    "Captain: Ana  Ruiz.¦captained by Bo.¦captain = Cy¦TOP SCORERS|Dé Lu,¦Founded in 19045¦"
    "founded in 1901.¦the 1954 FIFA World Cup¦two championships.¦Old Stadium and New stadium.¦"
    ", Ana Ruiz (Famous player)¦Zürich² Stadium;"
).split("¦")
WIKITEXT_FRAGMENTS = (
    "{{a|{{b}}}}¦{{cite\nx}}¦{{¦}}¦\n¦\r\n¦\xa0¦''¦==H==¦===H===¦[[File:x|[[Cup]]]]¦[[image:y]]¦"
    "[[cup|a]]¦[[ :category:Old]]¦[[a_b#c]]¦[[#x]]¦[[ßa]]¦[[:]]¦<ref name=n/>¦<ref>r</ref>¦"
    "<!-- [[Z]]\n-->¦<b>¦{|\n|c\n|}¦( )¦[http://h l]¦&amp;lt;¦&euro;¦&#65;¦&nbsp;¦"
    "<script>\nx</script>¦\n {{infobox t\n| Name = [[Z|z]] \n|x\n | a=b=c\n|=\n¦\n }} \n¦"
    "\n|late = 1¦[[Category:Football]]¦[[Category:Teams]]¦[[Category:Teams]]¦[[Category:Cups]]¦"
    "[[Category:Old]]¦[[Category:Music]]"
).split("¦")
HTML_FRAGMENTS = (
    "<p>¦<p>¦<P id=1>¦</p>¦</P >¦</div>¦<pre>¦<br/>¦<b>¦</a>¦< 3¦<!-- <p>x -->¦"
    "<script>'<p>'</script>¦<STYLE a>p{}</style >¦<i title='a > <p>'>¦&amp;lt;¦&nbsp;¦&#150;¦"
    "&#x1F3C6;¦&apos;¦&check;¦&nope;¦& ¦&copy ¦<a name=top>¦<a href=''>¦<a href>¦"
    "<a data-href='/wiki/Z'>¦\n¦it's¦<u x=it's>"
).split("¦")
QUERY_TEXTS = (
    '¦ ¦the of¦+cup -final¦-cup¦"world cup"^2 title:cup¦wi* te?m¦*up¦teem~1 wrold~¦"cup world"~2¦'
    '"cup¦cup AND final¦cup^0 goal¦url:empty¦cupp¦"cup cup"~99999999999¦cup~12¦a:b:c¦(cup¦'
    'cup\xa0 WORLD¦""¦finnal zzzzzzzz'
).split("¦")


class EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def hot(self, choices):
        """Return the first choice (the hot key) a third of the time, otherwise a random choice."""
        return choices[0] if self.random.random() < 1 / 3 else self.pick(*choices)

    def mix(self, fragments, max_count, separator=" "):
        return separator.join(
            self.random.choices(fragments, k=self.random.randint(0, max_count))
        )

    def time(self):
        days = self.pick(0, 1, 4, 4, 5, 7)
        minutes = self.pick(0, 10, 30, 60, 61, 100, 1439)
        offset = timedelta(
            days=days, minutes=minutes, microseconds=self.pick(0, 0, 0, 1)
        )
        return datetime(2024, 3, 17, tzinfo=timezone.utc) + offset

    def slug(self):
        slug = self.hot(TITLES).replace(" ", "_")
        return self.pick(
            *[slug] * 12,
            slug.replace("é", "%C3%A9"),
            f"{slug}#x",
            f"{slug}?a=1",
            "%FF/",
        )

    def link(self):
        prefix = self.pick(
            *["/wiki/"] * 8,
            BASE_URL,
            BASE_URL[6:],
            "//other.org/wiki/",
            "/wiki/Talk:",
            "../",
        )
        tag = self.pick('<a href="{}">', "<A x='>' HREF = '{}'>", "<a href={} rel=n>")
        slug = self.pick(self.slug(), self.pick(*TITLES[:20]).replace(" ", "_"))
        href = prefix + self.pick("", "", "", "", "Missing_") + slug
        return tag.format(href) + self.mix(WORDS, 2) + self.pick("</a>", "</a>", "")

    def html(self):
        body = self.mix(
            HTML_FRAGMENTS + WORDS + FACT_SENTENCES + [self.link() for _ in range(40)],
            50,
        )
        return (
            self.pick("<p>", "")
            + body
            + self.pick("", "", "<a href='/wiki/Z", "<!-- cut")
        )

    def markup(self):
        body = self.mix(WIKITEXT_FRAGMENTS + FACT_SENTENCES, 25, self.pick(" ", ""))
        return self.pick(
            *[body] * 9, None, "", f'<text a="1">{body}</text>', "#ReDirect [[Z]]"
        )

    def wiki_page(self, page_id, title):
        body = self.markup()
        size = self.pick(None, 3, len((body or "").encode()))
        revision = {
            "id": self.pick(None, 1, 2, 3),
            "timestamp": self.pick(None, self.time(), self.time()),
            "text": {"_VALUE": body, "_bytes": size},
        }
        redirect = self.pick(
            None, None, {"_title": None}, *({"_title": self.hot(TITLES)},) * 2
        )
        ns = 14 if title.startswith("Category:") else 0
        return page_id, ns, title, redirect, self.pick(*[revision] * 9, None)

    def details(self):
        field_names = [
            "title",
            "stadiums",
            "Stadiums",
            "team_captains",
            "match_details",
            "url",
            "content",
        ]
        return {
            name: self.pick(
                None, [], ["Cup", None, " Cup "], *[[self.mix(WORDS, 3), "x"]] * 3
            )
            for name in self.random.sample(field_names, self.random.randint(0, 4))
        }

    def url(self):
        return self.pick(None, "", "empty", *[BASE_URL + self.slug()] * 9)

    def damaged(self, body):
        truncated = body[: self.random.randint(0, len(body))]
        misspelt = body.replace("null", "nul")
        return self.pick(*[body] * 8, truncated, misspelt, body + " x")

    def page_file(self):
        def make_record():
            record = {
                "url": self.pick(BASE_URL + self.slug(), self.url(), 7),
                "content": self.html(),
            }
            return self.pick(
                record,
                record,
                record | {"more": {"url": 1}},
                {"URL": "u", "content": True},
            )

        records = self.pick(
            make_record(),
            [make_record(), make_record()],
            [make_record()] * 2,
            [],
            [make_record(), 1],
            None,
        )
        return self.damaged(json.dumps(records, indent=self.pick(None, 2)))

    def dump_file(self):
        def make_record():
            timestamp = self.pick(
                *["2024-03-01T10:00:00Z"] * 5,
                "2024-03-01T10:00:00.123456+02:00",
                "soon",
            )
            body = self.pick(
                escape(self.markup() or ""), escape(self.markup() or ""), " ", "a & b"
            )
            parts = [
                self.pick(*[f"<title>{self.hot(TITLES)}</title>"] * 9, ""),
                self.pick(
                    *["<id>5</id><ns>0</ns>", "<x><id>1</id></x><id>6</id>"] * 4,
                    "<id>?</id>",
                ),
                self.pick("", '<redirect title="A &amp; B" />'),
                f"<revision><id>9</id><timestamp>{timestamp}</timestamp>",
                self.pick(
                    "<minor />", "<contributor><username> U </username></contributor>"
                ),
                self.pick(
                    *[f'<text bytes="4">{body}</text>'] * 5, '<text deleted="d" />'
                ),
            ]
            return f"<page>{''.join(parts)}</revision></page>\n"

        return self.damaged(
            f"<pages>{''.join(make_record() for _ in range(self.pick(0, 4, 9)))}</pages>"
        )

    def record_file(self):
        def make_line():
            details = self.details() | self.pick(
                {}, {"a": "[]", "b": 5, "c": [1, True]}
            )
            record = {
                "url": self.url(),
                "content": self.mix(WORDS, 9),
                "extracted_details": details,
            }
            return self.damaged(json.dumps(self.pick(*[record] * 5, {}, 42, [record])))

        return self.mix(
            [make_line() for _ in range(5)] + ["", " "], 8, self.pick("\n", "\r\n")
        )

    def clause(self, clause_id, query_id, group_ids):
        arguments_by_kind = {
            "terms": [self.mix(WORDS, 4), BASE_URL + self.slug()],
            "phrase": [self.mix(WORDS[:17], 3), "cup cup", "world cup"],
            "near": [self.mix(WORDS[:17], 4), "cup cup", "cup world cup"],
            "wildcard": [
                "*",
                "CU*",
                "?",
                "??",
                "*n",
                "*a*",
                "half_*",
                "3.?",
                "%*",
                "\\",
                BASE_URL + "1*",
            ],
            "regex": [
                "t.a.?",
                "cups?",
                "(cup",
                "a)(b",
                "[0-9]{4}",
                "go|win",
                ".",
                r"f\.c",
                "cu{0}.*",
            ],
            "fuzzy": ["TEEM", "cpu", "go", "wrold", "𝐀", "", BASE_URL + "Cap"],
            "range": ["cup", "Team", "1", "ﬁ", "", BASE_URL],
            "group": [None],
            "unknown": ["cup"],
        }
        kind = self.pick(*arguments_by_kind, "terms", "terms", "group")
        return (
            *(
                clause_id,
                query_id,
                self.pick(None, None, clause_id, *group_ids, *group_ids),
            ),
            *(self.pick(*["should"] * 6, "must", "must_not"), kind),
            self.pick(*[None] * 6, "content", "title", "url", "nowhere"),
            self.pick(None, *arguments_by_kind[kind] * 3),
            *(self.pick(None, "cups", "team", "𝐀𝐁"), self.pick(None, True, False)),
            *(self.pick(None, -1, 0, 1, 2, 3, 7), self.pick(None, None, 0.5, 2.0, 0.0)),
        )

    def saved_searches(self):
        clauses = []
        for query_id in range(60):
            group_ids = []
            for _ in range(self.pick(1, 3, 6, 14)):
                clauses.append(self.clause(len(clauses), query_id, group_ids))
                group_ids += [clauses[-1][0]] if clauses[-1][4] == "group" else []
        return clauses

    def redelivered(self, rows):
        return rows + self.random.sample(rows, len(rows) // 10)


def generate_edge_case_rows(seed=1):
    """Generate rows for every input table, keyed by table name."""
    generator = EdgeCaseGenerator(seed)
    pick = generator.pick
    random_time = generator.time
    pick_skewed = generator.hot
    contents = [generator.mix(WORDS, 30) + pick("", ". A. B") for _ in range(50)] + [
        None,
        "",
        "the of",
    ]
    html_bodies = [generator.html() for _ in range(70)] + [None, "", " "] * 5
    queries = [
        "world cup",
        None,
        *QUERY_TEXTS,
        *(generator.mix(WORDS, 4) for _ in range(20)),
    ]
    file_names = [
        "a b.json",
        "_a.json",
        ".b.json",
        "é+%41:[1].json",
        "../up.json",
        "sub/c.json",
        "d.JSON",
    ]
    file_names += [f"{number}.json" for number in range(14)]
    titles = TITLES[:-6] + [pick_skewed(TITLES) for _ in range(25)] + TITLES[-5:]
    labelled_urls = sorted({BASE_URL + generator.slug() for _ in range(60)})
    fetches = [
        (n, BASE_URL + generator.slug(), pick(*html_bodies), random_time())
        for n in range(150)
    ]
    edits = [
        (
            n,
            random_time(),
            *generator.wiki_page(pick_skewed(range(40, 70)), pick_skewed(TITLES)),
        )
        for n in range(70)
    ]
    requests = [
        (n, pick_skewed([1, 2, 3, None]), random_time(), pick_skewed(queries))
        for n in range(-1, 120)
    ]
    requests += [(200 + n, 4, random_time(), query) for n, query in enumerate(queries)]
    return {
        "page_fetches": generator.redelivered(fetches),
        "start_urls": [(n, BASE_URL + generator.slug()) for n in (3, -2, 9, 4)],
        "pages": [(n, generator.url(), pick_skewed(html_bodies)) for n in range(40)],
        "page_files": [(name, generator.page_file()) for name in file_names]
        + [("no bytes é.json", "")],
        "dump_files": [(name, generator.dump_file()) for name in file_names],
        "record_files": [(name, generator.record_file()) for name in file_names],
        "wiki_pages": [
            generator.wiki_page(n - 3, title) for n, title in enumerate(titles)
        ],
        "wiki_edits": generator.redelivered(edits),
        "corpus_docs": [
            (
                n,
                generator.url(),
                pick_skewed(contents),
                pick(None, *[generator.details()] * 3),
                random_time(),
            )
            for n in range(-5, 85)
        ],
        "search_log": generator.redelivered(requests),
        "query_clauses": generator.saved_searches(),
        "relevance_labels": [
            (
                n,
                pick_skewed(queries[-12:]),
                pick(*range(95)),
                pick(None, 0, 0, 1, 2, 3, 9),
                n % 40 == 0,
            )
            for n in range(200)
        ],
        "page_labels": [
            (
                url,
                pick("team", "music", "venue", None),
                pick(True, False, None),
                n % 4 == 0,
            )
            for n, url in enumerate(labelled_urls)
        ],
    }
