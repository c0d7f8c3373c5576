"""Small input tables covering edge cases. All data is synthetic, including the malformed text."""

import random

from jobloom.sources.schemas import POSTING_FIELDS
from tests.support import at

HOT_URL = "https://www.jobs.example/job-listings-promoted"

LOCATIONS = [
    None,
    "",
    " ",
    "Mumbai, Hyderabad",
    "navi MUMBAI",
    "Bangalore Rural",
    "Chennai",
    "पुणे",
]
EXPERIENCES = [
    None,
    "",
    "Fresher",
    "0-2 Yrs",
    "1.5-3 years",
    "03–05 years",
    "5+ years",
    "6 months",
    "३-५ वर्ष",
    "2147483647",
    "2147483648 years",
    "10 - 15 years",
    "0000000000004",
]
SALARIES = [
    None,
    "",
    "\u00a0",
    "Not Disclosed",
    "5 LPA\nNOT disclosed",
    "3-6 Lacs P.A.",
    "3.5-6 Lacs",
    "2.25-4.75\u00a0LACS",
    "50,000-3 Lacs",
    "5 to 8 LPA",
    "1-1.5 Cr",
    "₹ 25,000 per\tmonth",
    "2 years, 5 lakhs",
    "2-5 years\r\n4-7 LPA",
    "7\nLPA",
    "0 LPA",
    "0.0005 lakh",
    "999 Lacs",
    "1000 lacs",
    "1,20,000 lpa",
    "4.1 Lac",
    "4.11 Lac",
    "4.105 Lac",
    "6 LPA",
    "6 LPA",
    "NA",
]
SKILLS = [
    "SQL",
    " sql\t",
    "MySQL",
    "Python",
    "Advanced Excel",
    "BI",
    "Power\u00a0BI",
    "PowerBI",
    "Machine Learning",
    "Statistics",
    "Labour Laws",
    "Azure",
    "Analytics",
    "Business Analytics",
    "Dashboards",
    "R",
    "😀",
    "😀😀",
    "ｚｚ",
    "C++",
    "AWS S3",
    "Excel ３６５",
    "Code Review",
    "Tableau",
    "Terms & Conditions",
    'say "hi"',
    "back\\slash",
    "डेटा विश्लेषण",
    "\u2003",
    "",
    "Modélisation",
]
COMPANIES = [
    None,
    "",
    " \t",
    "Zorvane Labs",
    "ZORVANE  Labs\u00a0",
    "Zorvane Labs Pvt. Ltd.",
    "Zorvane Lab",
    "Zorvane Labz Private Limited",
    "Zorvane Lbz",
    "Zorvane L",
    "Zorvane La",
    "Quill LLP",
    "Quill",
    "Quilt",
    "Quill Limited LLP",
    "Télécom Nord, Inc.",
    "Telécom Nord",
    "limited",
    "😀 Emoji Works",
    "😁 Emoji Works",
]
SENTENCES = [
    "You will use SQL Server and C++ to check the weekly figures.",
    "MySQL, NoSQL and .NET are a plus; asp.net is not.",
    'Files sit under D:\\Extracts\\new, marked "draft".\r\nPython3 or python, either is fine.',
    "Knowledge of 𝐀sql, sqlé and sql_loader helps ++ more.",
    "  Read more on our HOME page.  ",
    "Power BI and power  bi reports go to the finance desk each month.",
]
AGES = [
    None,
    "Today",
    " JUST NOW\u00a0",
    "Few hours ago",
    "30+ days ago",
    "1 week ago",
    "12345 days ago",
]
APPLICANTS = [None, "37", " 100+ ", "Less than 10", "1234567890", "३७", "7\n"]
TERMS = [
    ("Tools", None),
    ("SQL", 1),
    ("sql server", 2),
    ("MySQL", 2),
    ("sql", 8),
    ("c++", 1),
    (".net", 99),
    ("Data", None),
    ("++", 8),
    ("", 8),
    (" python", 1),
    ("python", 14),
    ("power bi", 12),
    ("tableau", 13),
    ("azure", 15),
    ("d:\\extracts", 5),
    ("😀😀", 16),
]


def _random_url(rng: random.Random) -> str:
    base_url = f"https://www.jobs.example/job-listings-{rng.randrange(150)}"
    return rng.choice(
        [HOT_URL] * 6 + [base_url] * 10 + [base_url + "?src=x?y", base_url.upper(), ""]
    )


def _random_timestamp(rng: random.Random):
    """Pick from a small set of timestamps to cover ties, both sides of midnight and empty weeks."""
    day = rng.choice([0, 1, 6, 7, 30, 31, 132, 133, 140])
    return at(
        days=day, microseconds=rng.choice([0, -1, 1, 900_000_000, 68_400_500_000])
    )


def _random_posting(rng: random.Random) -> dict:
    skills = rng.choice([", ", ",", "\r\n"]).join(
        rng.choices(SKILLS, k=rng.randrange(9))
    )
    description = " ".join(rng.sample(SENTENCES, rng.randrange(5)))
    return {
        "run_id": rng.randrange(1, 8),
        "job_title": rng.choice(
            [None, "", "Data Analyst", ' "Senior", Analyst ', "#1 Analyst"]
        ),
        "company": rng.choice(COMPANIES),
        "location": rng.choice(LOCATIONS),
        "experience": rng.choice(EXPERIENCES),
        "salary": rng.choice(SALARIES),
        "posted_time": rng.choice(AGES),
        "applicants": rng.choice(APPLICANTS),
        "job_description": rng.choice(
            [None, "-" * 60, " ".join(SENTENCES[:3]), *[description] * 5]
        ),
        "key_skills": rng.choice([None, *[skills] * 9]),
        "job_url": _random_url(rng),
        "scraped_at": _random_timestamp(rng),
        "loaded_at": _random_timestamp(rng),
    }


def _random_listing(rng: random.Random, listing_id: int) -> dict:
    return {
        "listing_id": listing_id,
        "job_title": rng.choice([None, "", " ", "Data Analyst\u00a0", "BI Developer"]),
        "company": rng.choice(COMPANIES[:5]),
        "location": rng.choice(LOCATIONS),
        "experience": rng.choice(EXPERIENCES),
        "job_url": _random_url(rng),
        "city": rng.choice(["Pune", "PUNE", "pune ", ""]),
        "page_no": rng.randrange(3),
        "seen_at": _random_timestamp(rng),
    }


def _random_card_html(rng: random.Random) -> str:
    relative_urls = [
        "/job-listings-1?a=1&amp;b=2",
        "../job-listings-2",
        "//cdn.example/x",
    ]
    link = rng.choice([_random_url(rng), *relative_urls])
    linked_title = f'<A CLASS="x title" HREF="{link}"> <b>Analyst</b></A>'
    parts = [
        rng.choice([linked_title, '<a class="title">T</a>', ""]),
        rng.choice(
            [f"<a href='{link}'>more</a>", '<a class="subtitle" href="/saved">save</a>']
        ),
        rng.choice(
            ['<a class="comp-name">Quill &amp; Co</a>', '<a class="Comp-Name">no</a>']
        ),
        rng.choice(
            ['<span class=locWdth>Pune<i style="DISPLAY : none">Agra</i></span>', ""]
        ),
    ]
    css_class = rng.choice(
        ["cust-job-tuple row", "srp-job-promotion", "cust-job-tuple-skeleton"]
    )
    return f'<div class="{css_class}">{"".join(parts)}</div>'


def _random_search_page(rng: random.Random, fetch_id: int) -> dict:
    cards = "".join(_random_card_html(rng) for _ in range(rng.randrange(7)))
    return {
        "fetch_id": fetch_id,
        "run_id": rng.randrange(1, 8),
        "city_ord": rng.randrange(1, 4),
        "city": rng.choice(["Pune", ""]),
        "page_no": rng.randrange(5),
        "url": "https://www.jobs.example/search/deep?q=1",
        "fetched_at": at(minutes=rng.randrange(3)),
        "html": rng.choice([None, f"<!-- {cards} -->", *[f"<body><main>{cards}"] * 8]),
    }


def _random_detail_page(rng: random.Random, fetch_id: int) -> dict:
    blocks = [
        "<H1> <b>Data</b>\n Analyst </H1>",
        "<h1 hidden>Old</h1>",
        '<div class="comp-name">Quill 4.1 1259 Reviews<br>second line</div>',
        '<span class="comp-name" style="display:none">Stale</span>',
        '<a href="/cmp/q">Q</a>',
        "<dl><dt>Company:<dd>Zorvane&nbsp;Labs<dt>Experience<dd>2 - 5 Years"
        "<dt>Location:<dd>Pune</dl>",
        '<div class="block">Remotely from NOIDA_2 or mumbai</div>',
        '<div class="expand">' + "long " * 12 + "</div><p>10+ YEARS",
        '<div class="hd_pay">2 years 9 LPA<br>5 yrs 4-7 LPA</div>',
        "<p>Pays 3.5-6 Lacs a year<p>₹\n 25,000 <br>Lakhs",
        "<p>Premium profile for ₹ 499</p>",
        '<script>track("Salary")</script>',
        "<!-- salary --><p>POSTED : | x<br>applicants:12+",
        "<div>Posted:<br> 3 days ago | Applicants: none</div>",
        "<ul>" + "".join(f"<li>{sentence}" for sentence in SENTENCES) + "</ul>",
        "<p>These are the many important key skills you need.</p>",
        "<div>Key Skills<h2>KEY SKILLS</h2><a>Inner</a></div>",
        "<h2>Key Skills</h2><a>SQL</a> <a>sql</a> <a>SQL</a> <a>R</a> <a hidden>Old</a>",
        "<footer><a>Careers</a> | <a>Trust &amp; safety</a></footer>",
    ]
    body = "".join(rng.sample(blocks, rng.randrange(9)))
    title = rng.choice(
        [*["Analyst"] * 9, "Customer Experience Lead", "Key skills &amp; salary"]
    )
    html = f"<html><head><title>{title}</title><style></style></head><body>{body}"
    return {
        "fetch_id": fetch_id,
        "url": _random_url(rng),
        "fetched_at": _random_timestamp(rng),
        "fetch_error": rng.choice([None, "timeout"]),
        "html": rng.choice([None, None, "", *[html] * 7]),
    }


def _random_posting_file(rng: random.Random) -> dict:
    cells = ["plain", "", '""', "NA", '"None"', " NA", '"a,b"', '"two\r\nlines\n\n"']
    cells += [
        '"say ""hi"""',
        '5" disk',
        "back\\",
        '"\\"',
        "₹ 😀",
        '"a"tail',
        "\t",
        "lone\rreturn",
    ]
    field_counts = rng.choices([10, 10, 10, 10, 9, 11, 1], k=rng.randrange(6))
    records = [
        ",".join(rng.choices(cells, k=num_fields)) for num_fields in field_counts
    ]
    valid_header = ",".join(POSTING_FIELDS)
    quoted_header = valid_header.replace("salary", '"salary"')
    header = rng.choice(
        [*[valid_header] * 5, quoted_header, valid_header[10:], valid_header + ","]
    )
    prefix = rng.choice(["", "", "\N{BYTE ORDER MARK}", "\n\r\n"])
    suffix = rng.choice(["", "\n", "\r\n", '\n,,,,,,,,,"cut off\nhere'])
    content = (
        prefix + rng.choice(["\n", "\r\n", "\n\n"]).join([header, *records]) + suffix
    )
    empty_content = rng.choice([None, "", "\r\n", "\N{BYTE ORDER MARK}", valid_header])
    return {
        "content": rng.choice([empty_content, *[content] * 5]),
        "delivered_at": _random_timestamp(rng),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 4) + [rows[0]] * 20
    return rng.sample(all_rows, len(all_rows))


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    runs = [
        {"run_id": 1, "cities": ["Hyderabad", None, "BENGALURU"], "max_pages": 3},
        {
            "run_id": 2,
            "role": "Data  Analyst ",
            "cities": ["Pune", "Pune", " Navi Mumbai"],
        },
        {"run_id": 3, "role": "DATA ANALYST", "cities": [], "started_at": at(days=-1)},
        {"run_id": 4, "role": "Unknown", "max_pages": 0},
        {
            "run_id": 5,
            "role": "bi %d",
            "cities": ["", "Agra", "Kochi", "Goa"],
            "max_pages": 1,
        },
        {"run_id": 9, "max_pages": -2},
        {"run_id": 10},
    ]
    return {
        "crawl_runs": runs,
        "search_pages": _with_duplicates(
            rng, [_random_search_page(rng, i) for i in range(220)]
        ),
        "listings": _with_duplicates(
            rng, [_random_listing(rng, i) for i in range(300)]
        ),
        "detail_pages": _with_duplicates(
            rng, [_random_detail_page(rng, i) for i in range(300)]
        ),
        "postings": [_random_posting(rng) for _ in range(600)],
        "posting_files": [_random_posting_file(rng) for _ in range(150)],
        "skill_terms": [
            {"term": term, "parent_id": parent_id} for term, parent_id in TERMS
        ],
    }
