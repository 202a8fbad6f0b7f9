"""Generate random tables from short lists of edge-case values, so that rare cases occur in combination.

All names, addresses and malformed strings here are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.rows import HEADER, april_datetime, make_page, result

TITLES = [
    "Data Analyst",
    "data analyst",
    " Data Analyst\xa0",
    "Analyst, Data",
    "Senior Data Analyst SQL",
    "Senior Data Analyst SQL/R",
    "Senior Data Analyst (C++/SQL)",
    "JavaScript Developer C++x .NET",
    'BI "Lead" \\ Big Data\r\nQualità Dati',
    "Java_EE a.NET <R> 🚀",
    "\xa0",
    "---",
    "🚀" * 255,
]
COMPANIES = [
    "Acme",
    "ACME",
    "\u3000Acme ",
    "A.C.M.E.",
    "Acne",
    "Northwind S.r.l.",
    "Northwinds Srl",
    "Northwands srl",
    "Nortwands, srl",
    "Abcdefgh",
    "Abcdefg",
    "Società È",
    "&",
    "*",
    " ",
]
LOCATIONS = [
    "Roma, Lazio",
    "ROME",
    "Lazio, Roma",
    "Ostia, Roma, Lazio",
    "Lido,Ostia",
    "Romaè",
    "Roma_Est, Italia",
    "Roma-Nord",
    "Italia",
    "italiano, Veneto",
    "Italia, provincia di Roma",
    "Milano ,\xa0Provincia di Milano",
    "Provincia di Milano, Lombardia",
    "Bari, Provincia di",
    "Bari, Bari",
    "S. Elena (isola), Bari",
    ", Lazio",
    "Torino,",
]
CREATED = [
    "2024-04-01T00:30:00+02:00",
    "2024-03-31T23:30:00-05:00",
    "2024-04-24t10:00z",
    "2024-04-23T10:00:00.123456789+18:00",
    " 2024-02-29T10:00:00+01 ",
    "2024-01-31T13:00:00Z",
    "2024-02-01T00:00:00Z",
    "1970-01-01T00:00:00Z",
    "2025-06-01T10:00:00Z",
    "0001-01-01T00:00:00Z",
    "9999-12-31T23:59:59Z",
    "2024-02-30T10:00:00Z",
    "2024-03-01T10:00:00",
    "2024-03-01T10:00:00+18:01",
]
EXTREME_DATES = [
    date(1, 1, 2),
    date(1970, 1, 1),
    date(2023, 3, 1),
    date(2024, 3, 31),
    date(9999, 12, 30),
]
INVALID_IDS = [
    None,
    "",
    " ",
    "x1",
    "7.0",
    "7e0",
    "1_0",
    "7\xa0",
    "7\x7f",
    "9223372036854775808",
    "٧",
]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "[{}]",
    "null",
    "<html>",
    '{"results": [{"id": "1"}',
    "{} x",
    "{}{}",
    "{'a': 1}",
]
EMPTY_BODIES = ["{}", '{"results": null}', '\n{"results":\n[], "took": 3}\n']
EXTRA_VALUES = [
    5,
    "5",
    1.5,
    True,
    False,
    None,
    "null",
    [],
    ["x"],
    {"a": 1},
    "{",
    " true",
]


def generate_edge_case_tables(seed):
    generator = _RandomRowGenerator(seed)
    return {
        "job_postings": [generator.posting(number) for number in range(400)],
        "role_labels": [
            (ad_id, generator.choice(["analyst", "software", None]))
            for ad_id in range(0, 500, 2)
        ],
        "search_hits": generator.with_repeats(
            [row for run_id in range(1, 46) for row in generator.run_of_hits(run_id)]
        ),
        "search_pages": generator.with_repeats(
            [row for run_id in range(1, 31) for row in generator.run_of_pages(run_id)]
            + [
                make_page(31, page_no, [result(str(page_no))])
                for page_no in range(1, 303)
            ]
        ),
        "staging_records": generator.with_repeats(
            [row for file_id in range(1, 15) for row in generator.staged_file(file_id)]
        ),
        "region_terms": [
            *(("Lazio", term) for term in ("Rome", "Roma", "Lazio", "Roma")),
            *(("Big cities", term) for term in ("roma", "Milano")),
            ("Islands", "S. Elena (isola)"),
            ("Nowhere", ""),
        ],
        "skill_terms": [
            *(
                (term.lower(), term)
                for term in (
                    "C++",
                    "R",
                    "SQL",
                    "sql",
                    "Java",
                    ".NET",
                    "Big Data",
                    "--",
                    "",
                )
            ),
            *(("data", term) for term in ("Data", "QUALITÀ DATI", "SQL")),
        ],
    }


class _RandomRowGenerator(random.Random):
    def or_missing(self, values):
        return (
            self.choice([None, "", " \t"])
            if self.random() < 0.07
            else self.choice(values)
        )

    def or_null(self, value):
        return None if self.random() < 0.1 else value

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def posting(self, number):
        boundary_date = self.choice(
            [date(2024, 1, 1), date(2024, 1, 31), date(2024, 3, 1), date(2024, 3, 24)]
        )
        day = self.choice([boundary_date] * 10 + EXTREME_DATES)
        noon = datetime(2024, boundary_date.month, boundary_date.day, 12)
        return {
            "id": 3 * number + 1,
            "source": self.or_missing(["board_it", "import", "import "]),
            "ad_id": number + 20 if number % 50 else -number - 1,
            "title": self.or_missing(TITLES + TITLES[:3] * 8),
            "company": self.or_missing(COMPANIES + COMPANIES[:3] * 8),
            "location": self.or_missing(LOCATIONS + LOCATIONS[:1] * 18),
            "url": self.or_missing(
                [f"u{self.randrange(500)}{suffix}" for suffix in ("", "?a#b", "#c?d ")]
                + ["?x"]
            ),
            "posted_at": self.or_null(
                day + timedelta(days=self.choice([-1, 0, 0, 0, 1]))
            ),
            "created_at": self.or_null(
                noon
                + timedelta(
                    days=self.choice([0, 0, 7]), microseconds=self.randint(-1, 1)
                )
            ),
        }

    def raw_fields(self):
        id_format = self.choice(
            ["{}"] * 6 + ["00{}", "+{}", " {}\t", "\x00{}\x1f", "-{}"]
        )
        fields = {
            "id": (
                self.choice(INVALID_IDS)
                if self.random() < 0.1
                else id_format.format(int(self.expovariate(1 / 20)))
            ),
            "title": self.or_missing(TITLES),
            "company": self.or_missing(COMPANIES),
            "location": self.or_missing(LOCATIONS),
            "created": self.or_missing(CREATED),
            "redirect_url": self.or_missing(["u1", " u2 ", "u,3"]),
        }
        if self.random() < 0.5:
            fields |= {
                "title": "Tester",
                "company": None,
                "location": "Bari",
                "created": None,
                "redirect_url": "u1",
            }
        if self.random() < 0.012:
            fields |= self.choice(
                [
                    {"title": "x" * 256, "company": "é" * 256},
                    {"redirect_url": "é" * 32_768},
                ]
            )
        return fields

    def run_of_hits(self, run_id):
        day = self.choice([day for day in range(1, 29) if day % 9])
        positions = [
            (rank, page_no, pos)
            for rank in range(3)
            for page_no in (1, 2)
            for pos in (0, 1, 2, 63, 64, 130)
        ]
        for rank, page_no, pos in self.sample(positions, self.randint(1, 30)):
            fetched_at = april_datetime(
                day + self.choice([0] * 12 + [4]),
                self.choice([6, 6, 23]),
                microseconds=pos // 100,
            )
            yield {
                "run_id": run_id,
                "fetched_at": fetched_at,
                "landed_at": fetched_at
                + timedelta(hours=self.choice([0] * 20 + [18, 200])),
                "query": (
                    "rare" if run_id == 7 and rank == 2 else ["sql", "SQL", "bi"][rank]
                ),
                "query_rank": rank,
                "page": page_no,
                "pos": pos,
            } | self.raw_fields()

    def search_result(self):
        fields = self.raw_fields()
        for name in ("company", "location"):
            fields[name] = self.choice(
                [{"display_name": fields[name], "area": {"display_name": "x"}}] * 9
                + [{}, None]
            )
        if self.random() < 0.2:
            fields["id"] = self.choice([7, -7, 21, 2**63])
        fields[self.choice(["salary", "Salary", 'a "b"', " ", "a.b"])] = self.choice(
            EXTRA_VALUES
        )
        return {name: value for name, value in fields.items() if self.random() > 0.03}

    def body(self):
        results = [self.search_result() for _ in range(self.choice([1, 2, 5, 5, 70]))]
        valid_body = json.dumps(
            {"results": results},
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, 1]),
        )
        return self.choices(
            [valid_body, self.choice(EMPTY_BODIES), self.choice(MALFORMED_BODIES)],
            [8, 3, 1.2],
        )[0]

    def run_of_pages(self, run_id):
        fetched_at = self.choice([april_datetime(run_id), datetime(2024, 3, 31, 2, 30)])
        for rank in range(self.randint(1, 2)):
            for page_no in self.choice(
                [[1, 2, 3], [1, 2, 3, 4], [2, 4], [1, 300, 301]]
            ):
                delay = timedelta(
                    hours=self.choice([1, 1, 400]), microseconds=self.randint(0, 1)
                )
                yield make_page(run_id, page_no, query_rank=rank, body=self.body()) | {
                    "status": self.choice([200] * 24 + [203, 399, 400, 503]),
                    "country": self.choice(["it", "IT"]),
                    "fetched_at": fetched_at,
                    "landed_at": fetched_at + delay,
                }

    def csv_record(self):
        values = [value or "" for value in self.raw_fields().values()] + ["extra", ""]
        quote_all = self.random() < 0.2
        return ",".join(
            (
                '"' + value.replace('"', '""') + '"'
                if quote_all or set(value) & set(',"\r\n')
                else value
            )
            for value in values[: self.choice([6] * 10 + [0, 2, 5, 7, 8])]
        )

    def staged_file(self, file_id):
        header = (
            {0: self.choice([HEADER, "1,Header,like,a record,,u"])}
            if file_id % 5
            else {}
        )
        records = {
            record_no: self.csv_record()
            for record_no in self.sample(range(1, 90), [40, 3, 40, 0][file_id % 4])
        }
        for record_no, text in (header | records).items():
            staged_at = april_datetime(self.randint(1, 28), microseconds=record_no)
            yield {
                "file_id": file_id,
                "record_no": record_no,
                "staged_at": staged_at,
                "csv_text": text,
            }
