"""Edge-case JSON, CSV and XML inputs. All are synthetic, and many are intentionally malformed."""

ORDER = '{"order_id":1,"customer_id":2,"product_id":3,"quantity":4,"price":12.5,"order_date":"2024-02-29"}'

_JSON_VALUES = [
    *(
        "7",
        "-7",
        "-0",
        "7.0",
        "2.7",
        "-2.7",
        "3.5e+00",
        "1e3",
        "1e400",
        "1e-400",
        "12.5",
        "25",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648.9",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *(
        '"007"',
        '" 3 "',
        '"+4"',
        '"\\t3"',
        '"3\\n"',
        '"1 2"',
        '"٣"',
        '".5"',
        '"5."',
        '"."',
        '"1d"',
        '"0x10"',
    ),
    *(
        '"NaN"',
        '"Infinity"',
        '"3,50"',
        '""',
        '"null"',
        '"W-9"',
        "null",
        "true",
        "[3]",
        '{"price":3}',
    ),
    *(
        '"2024-02-29"',
        '"2023-02-29"',
        '"2024-2-3"',
        '"2024-02-03 10:00:00"',
        '" 2024-02-03"',
        "20240203",
    ),
    *(
        '"0000-01-01"',
        '"0001-01-01"',
        '"1582-10-10"',
        '"9999-12-31"',
        '"say \\"},{\\" \\\\"',
        '{"a":1,"a":2}',
    ),
]
_JSON_FIELD_NAMES = [
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "price",
    "order_date",
]
_JSON_EXTRA_FIELD_NAMES = [
    "qty",
    "Price",
    "price ",
    "",
    "a.b",
    "`",
    "seal",
    "_error",
    "total_amount",
    "größe",
]

_XML_CHILDREN = [
    *(
        "<product_id>007</product_id>",
        "<product_id>\n\t12 </product_id>",
        "<product_id>A1</product_id>",
    ),
    *(
        "<product_id>1</product_id>",
        "<product_name/>",
        "<product_name> </product_name>",
    ),
    '<product_name lang="de"> Tee &amp; <![CDATA[<Kanne>]]><!-- note --> &#x1F33F; </product_name>',
    *(
        "<category>Tools</category>",
        "<category></category>",
        "<Category>Toys</Category>",
    ),
    *(
        "<price>10.0</price>",
        "<price> 9.99 </price>",
        "<price>NaN</price>",
        "<price>1e2</price>",
    ),
    *(
        "<packaging><price>99</price></packaging>",
        "<bundle><product><price>5</price></product></bundle>",
    ),
]

_CSV_FIELDS = [
    *(
        "7",
        " 18 ",
        "-1",
        "017",
        "2147483648",
        "1.0",
        "x",
        "",
        '""',
        " ",
        '" "',
        "2024-02-29",
        "2023-02-29",
    ),
    *(
        '"a,b"',
        '"two\nlines"',
        '"gap\r\n\r\nhere"',
        '"say ""hi"""',
        '""""',
        "Фуся",
        "back\\slash",
        '5" nail',
    ),
]


def _corrupt_text(rng, text):
    pos = rng.randrange(len(text))
    return rng.choice(
        [
            text[:pos],
            text[:pos] + text[pos + 1 :],
            text[:pos] + rng.choice('{}[]<>&,"\\') + text[pos:],
        ]
    )


def _generate_order_json(rng):
    names = rng.sample(_JSON_FIELD_NAMES, rng.randint(3, 6)) + rng.sample(
        _JSON_EXTRA_FIELD_NAMES, rng.randint(0, 2)
    )
    rng.shuffle(names)
    return (
        "{" + ", ".join(f'"{name}": {rng.choice(_JSON_VALUES)}' for name in names) + "}"
    )


def order_lines(rng):
    edge_cases = [
        *(
            ORDER,
            f"  {ORDER} ,\t",
            f"{ORDER},,",
            f",{ORDER}",
            f"{ORDER} junk",
            ORDER * 2,
            f"{ORDER},{ORDER}",
        ),
        *(
            f"[{ORDER}]",
            f"{ORDER}]",
            f"{ORDER}],[{ORDER}",
            ORDER + ']],"x":[[{}',
            ORDER + '],[{"seal":"1"}]]}',
        ),
        *(
            "",
            " \t\r",
            "\u00a0",
            "\f",
            ",",
            "[",
            "]",
            "null",
            "7",
            '"{}"',
            "{}",
            "{},",
            f"\ufeff{ORDER}",
        ),
        *(
            "{'price':1}",
            "{price:1}",
            '{"price":NaN}',
            '{"price":007}',
            '{"price":1,}',
            '{"price":1}/**/',
        ),
        '{"price":1,"price":1,"gift":true,"gift":true}',
        *(
            '{"a":"\\q","price":2}',
            '{"a":"tab\there"}',
            '{"pr\\u0069ce":2}',
            '{"note":"' + "é\\n" * 50_000 + '"}',
        ),
    ]
    valid_lines = [_generate_order_json(rng) for _ in range(1500)]
    return (
        edge_cases
        + valid_lines
        + [_corrupt_text(rng, line) for line in valid_lines[:700]]
    )


def generate_order_files(rng):
    edge_cases = [
        *(
            ORDER,
            f"[{ORDER}]",
            f"\r\n[\r\n  {ORDER},\r\n  {ORDER}\r\n]\r\n",
            "[]",
            " [ ] ",
            "",
            " \n",
            "[{}]",
        ),
        *(
            f"{ORDER},",
            f"{ORDER}\n{ORDER}",
            f"[{ORDER},]",
            f"[{ORDER}] junk",
            f"[{ORDER}][{ORDER}]",
            f"[{ORDER}],",
        ),
        *(
            f"[{ORDER},null]",
            f"[{ORDER},7]",
            f'[{ORDER},""]',
            f"[[{ORDER}]]",
            f"[{ORDER}],[{ORDER}]",
            "null",
        ),
        *(f"[{ORDER}", "<html><body>502</body></html>"),
    ]
    valid_files = [
        "[" + ",\n".join(_generate_order_json(rng) for _ in range(5)) + "]"
        for _ in range(80)
    ]
    return edge_cases + valid_files + [_corrupt_text(rng, text) for text in valid_files]


def generate_customer_files(rng):
    header = "customer_id,first_name,last_name,email,signup_date,age"
    edge_cases = [
        *(
            "",
            "\ufeff",
            "\n \r\n",
            header,
            f"\ufeff{header}\r\n1,A,B,c,2024-01-01,18",
            f"\ufeff\n\n{header}\n \n2",
        ),
        *(
            "age,age,,Age\n1,2,3,4\n",
            f'{header}\n,,,,,\n""\n',
            f'{header}\n3,"' + 'a""\n' * 50_000 + '"\n',
        ),
    ]

    def generate_csv_file():
        names = rng.sample([*header.split(","), "tier", "mail"], rng.randint(4, 8))
        lines = [",".join(rng.choice([name, f'"{name}"']) for name in names)]
        lines += [
            ",".join(rng.choices(_CSV_FIELDS, k=rng.randint(0, 9))) for _ in range(12)
        ]
        line_ending = rng.choice(["\n", "\r\n"])
        return line_ending.join(lines) + rng.choice(["", line_ending])

    return edge_cases + [generate_csv_file() for _ in range(60)]


def generate_product_files(rng):
    product = "<product><product_id>5</product_id><price>10</price></product>"
    valid_xml = f"<products>{product}</products>"
    edge_cases = [
        *(
            valid_xml,
            f"<products>{product}\n",
            "<products>",
            "<products/>",
            "",
            " \n",
            f"\ufeff{valid_xml}",
            "junk",
        ),
        *(
            f"{valid_xml}<!-- end -->\n",
            f"{valid_xml}junk",
            valid_xml * 2,
            f"<products>{product}<product>",
            valid_xml[:-3],
        ),
        *(
            f"<products><group>{product}</group></products>",
            f"<catalogue>{product}",
            '<?xml version="1.0"?>',
        ),
        f'<?xml version="1.0" encoding="ISO-8859-1"?><!-- <x> --><products a="é">{product}<!-- cut',
        '<?xml version="1.0" encoding="ISO-8859-1"?><products><product><category>é</category></product>',
        *(
            f"<products>{product}<products></products>",
            "<products><product><price>1 & 2</price></product>",
        ),
    ]

    def generate_xml_file():
        records = [
            "".join(rng.choices(_XML_CHILDREN, k=rng.randint(0, 7))) for _ in range(4)
        ]
        body = "".join(
            f'\n  <product kind="x">{record}</product>' for record in records
        )
        return f"<products>{body}" + rng.choice(["", "\n</products>\n"])

    valid_files = [generate_xml_file() for _ in range(80)]
    return edge_cases + valid_files + [_corrupt_text(rng, text) for text in valid_files]
