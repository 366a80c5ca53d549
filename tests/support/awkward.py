"""Generate a small, randomized store dataset of edge-case values.

All data is synthetic, including the passwords and the deliberately malformed files and request bodies.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.support.tables import at

WALLETS = ["0x" + f"{digit:x}" * 40 for digit in range(8, 16)]
CONTRACTS = [f"0xC0{index:038X}" for index in range(40)]
EMAILS = [
    "ana@shop.test",
    "ANA@shop.test",
    "ána@shop.test",
    "ana@shop.test ",
    "",
    "PURCHASING@wholesale.example",
]
EMAILS += [f"buyer{index}@shop.test" for index in range(14)]
STATUSES = (
    ["COMPLETE"] * 4 + ["CREATED"] * 5 + ["PENDING"] * 3 + ["complete", "CREATED ", ""]
)

PRODUCT_NAMES = [
    "Tea",
    "Tea",
    "téa",
    "Téa ",
    "",
    " ",
    "Éclair",
    "100% juice",
    "100 g",
    "t_a",
    "in\\out",
    "a.*b",
]
PRODUCT_NAMES += [
    "two\nlines",
    "🎁 box",
    "🎁 boxes",
    "ЧАЙ",
    'say "hi"',
    "x" * 300,
    "x" * 257 + "y",
    "out%",
    "[a]+(b)?",
]
PRODUCT_NAMES += [
    f"Sturdy garden  rake with long handle {suffix}"
    for suffix in ("", "XL", "XXL", "2", "2 ", "no. 17")
]
CATEGORY_NAMES = [
    "Garden",
    "Garden",
    "garden",
    "Tea",
    "Iced Tea",
    "Tea Range",
    "Home Décor",
    "decor",
    "",
    "Empty",
]
CATEGORY_NAMES += ["Empty", "a|b", "back\\", "🎁", "～", "y" * 257]
TERMS = [
    "tea",
    "TÉA",
    "t_a",
    "t\\_a",
    "%",
    "_",
    "___",
    "100%",
    "100\\%",
    "out\\",
    "\\",
    "in\\\\out",
    "a.*b",
    ".",
    " ",
]
TERMS += [
    "o_l",
    "🎁_b",
    "чай",
    "x%x%y",
    "rake with long handle x",
    "sturdy%handle 2",
    "nothing",
    "",
    7,
    None,
    ["tea"],
]
TERMS += ["[a]+(", "range", "decor", "back\\", "en", "x" * 280, "\\e"]

PRICES = ["4", "2.5", ".75", "8.", "1_250", "2.5e1", " 3 ", "7\r", "+1E-2"] * 6
PRICES += [
    "0",
    "-1",
    "",
    "1d",
    "0x1p3",
    "nan",
    "inf",
    "1e999",
    "1e-999",
    "1__0",
    "_1",
    "1._5",
    "٣",
    "1 2",
]
NUMBERS = [2.7, "2", " +1_0 ", True] * 3 + [
    0,
    -4,
    0.5,
    False,
    "",
    "2.7",
    "x",
    None,
    [3],
    {"n": 1},
    2**31,
    10**25,
]
NUMBERS += ["9" * 50, "-" + "9" * 30, 1e300, 2**63, "1_", "true"]
SIGN_UP_EMAILS = EMAILS[:12] + [
    "new@shop.test",
    "NEW@shop.test",
    "new@shop.test x",
    "new@shop.testé",
    ".a@shop.test",
]
SIGN_UP_EMAILS += [
    " a@shop.test",
    "a@shop.c",
    "a@shop.toolongend",
    "a@shop.c|m",
    "a@shop.co_",
    "new@shop.test\n",
    5,
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    '"text"',
    '[{"name": "tea"}]',
    '{"name": "tea"',
    "name=tea",
    "{'name': 'tea'}",
]
MALFORMED_BODIES += ['{"name": "tea"} and more', "{}"]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.products = self.ids(len(PRODUCT_NAMES))
        self.categories = self.ids(len(CATEGORY_NAMES))
        self.orders = self.ids(70)
        self.users = self.ids(16)

    def ids(self, count: int) -> list[int]:
        ids = [-3, 0, 2**40, *self.random.sample(range(1, 3 * count), count - 3)]
        return self.random.sample(ids, count)

    def mostly(self, default, *edge_cases):
        return default if self.random.random() < 0.85 else self.pick(edge_cases)

    def skewed(self, values: list):
        return values[int(len(values) * self.random.random() ** 2.5)]

    def wallet_as_sent(self, wallet: str) -> str:
        return self.mostly(
            wallet,
            wallet.upper(),
            wallet[2:],
            f"{wallet}\n",
            f" {wallet}",
            wallet[:-1],
            "",
        )

    def with_copies(self, records: list[tuple]) -> list[tuple]:
        return records + self.random.choices(records, k=len(records) // 8)

    def logged(self, count: int) -> list[tuple]:
        """Generate (id, ts, logged_at) tuples with coarse timestamps to produce ties and exact boundary values."""
        minutes = [
            self.pick([0, 0, 0, 24, 48, 49, 130]) * 60 + 10 * self.random.randrange(12)
            for _ in range(count)
        ]
        delays = [self.mostly(0.01, 0, 59, 60, 60.001, 4000, -90) for _ in range(count)]
        return [
            (record_id, at(ts), at(ts + delay))
            for record_id, ts, delay in zip(self.ids(count), minutes, delays)
        ]

    def store_order(self, order_id: int) -> tuple:
        amount = self.mostly(self.pick([10.0, 10.5, 29.99, 40.0]), 0.0, -2.5, 0.25, 5e6)
        created_date = date(2024, 11, 20) + timedelta(
            days=self.pick([0, 1, 9, 43, 110, 111, 170, 171, 193, 194, 200])
        )
        address = self.mostly(self.pick(CONTRACTS), None)
        return (
            order_id,
            amount,
            self.pick(STATUSES),
            created_date,
            self.skewed(EMAILS),
            address,
        )

    def escrow(self, order_id: int) -> tuple:
        amount = self.mostly(self.pick([10, 29, 40]), 0, 7, 2**63 - 1)
        customer = self.skewed(WALLETS + [f"0x{order_id % 97:040x}"] * 12)
        courier = self.pick([None, WALLETS[1], WALLETS[2].upper()])
        flags = self.pick(
            [(False, False)] * 3
            + [(True, False), (True, True), (True, True), (False, True)]
        )
        return (
            order_id,
            amount,
            WALLETS[7],
            self.mostly(customer, customer.upper(), customer[2:]),
            courier,
            *flags,
        )

    def transaction(self) -> dict | None:
        kind = self.mostly(
            self.pick(["transfer", "create", "pay", "add_courier", "payout"]),
            "issue",
            None,
            "PAY",
        )
        wallets = WALLETS + [f"0xf{index:039x}" for index in range(25)]
        receiver = self.pick(
            wallets if kind in ("transfer", "issue") else CONTRACTS[:25]
        )
        wei = self.mostly(self.pick([10, 29, 40]), 0, None, 2**64 + 1, -5)
        fields = {
            "sender": (
                None
                if kind == "issue"
                else self.mostly(self.pick(wallets), None, receiver)
            ),
            "receiver": self.mostly(receiver.lower(), receiver.upper(), None),
            "wei": wei and Decimal(wei),
            "kind": kind,
            "party": self.pick([None, WALLETS[1], WALLETS[2], WALLETS[2].upper()]),
        }
        return None if self.random.random() < 0.03 else fields

    def block(self, block_number: int) -> tuple:
        transactions = self.mostly(
            [self.transaction() for _ in range(self.random.randrange(9))], None
        )
        return (
            block_number,
            at(self.random.randrange(-200, 0) * 1439.0007),
            WALLETS[0],
            transactions,
        )

    def catalog_file(self) -> str | None:
        def generate_line() -> str:
            name = self.mostly(
                self.pick(["new", "NÉW"]) + str(self.random.randrange(45)),
                "TEA",
                "z" * 257,
                "é" * 256,
            )
            category_variants = ["Tea", "TEA", "Fresh", "frésh", "", "Bio ", "bio"]
            categories = self.random.choices(category_variants, k=self.pick([1, 2, 3]))
            return f"{'|'.join(categories)},{name},{self.pick(PRICES)}"

        content = "\n".join(generate_line() for _ in range(self.pick([1, 2, 2, 3])))
        return self.mostly(
            content, None, "", content + "\n", content + ",1", "w" * 257 + "|" + content
        )

    def order_body(self) -> dict:
        def generate_item() -> object:
            fields = {
                "id": self.mostly(self.pick(self.products), *NUMBERS),
                "quantity": self.mostly(3, *NUMBERS),
            }
            return (
                fields
                if self.random.random() < 0.95
                else self.pick([{}, {"id": 1}, 4, None, json.dumps(fields)])
            )

        items = self.mostly(
            [generate_item() for _ in range(self.pick([1, 2, 3]))],
            [],
            "",
            None,
            {"id": 1},
            "[1]",
        )
        return {
            "requests": items,
            "address": self.mostly(
                self.wallet_as_sent(WALLETS[3]), None, int("1" * 40)
            ),
        }

    def request(self) -> tuple:
        sign_up_routes = ["register_customer", "register_courier"]
        route = self.pick(
            ["search"] * 4 + ["order"] * 4 + sign_up_routes * 2 + ["delete"] * 2
        )
        if route == "search":
            body = {
                field: self.pick(TERMS)
                for field in ("name", "category")
                if self.random.random() < 0.65
            }
        elif route == "order":
            body = self.order_body()
        else:
            form = {
                "forename": "Ana",
                "surname": " ",
                "email": self.pick(SIGN_UP_EMAILS),
                "password": "made-up-1",
            }
            body = form | self.mostly(
                {},
                {"forename": ""},
                {"surname": 1},
                {"password": None},
                {"password": "🎁" * 7},
            )
        raw_body = self.mostly(
            json.dumps(body, ensure_ascii=self.pick([True, False])), *MALFORMED_BODIES
        )
        logged_route = self.mostly(route, route, route, "Search")
        return (
            logged_route,
            self.mostly(self.skewed(EMAILS), None, "new@shop.test"),
            raw_body,
        )

    def event(self, customer_by_order: dict[int, str]) -> tuple:
        order_id = self.mostly(self.skewed(self.orders), None, 9999)
        actor = self.mostly(
            self.wallet_as_sent("0x" + customer_by_order.get(order_id, "0" * 40)[-40:]),
            None,
            *WALLETS,
        )
        balance = self.pick([None, 10, 11, 29, 30, 10**7, 10**30])
        return (
            self.pick(["pay", "pickup", "deliver"] * 5 + ["refund"]),
            order_id,
            actor,
            balance and Decimal(balance),
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all tables with duplicate names and log rows, orphaned foreign keys, extreme values and tied timestamps."""
    generator = _EdgeCaseGenerator(seed)
    pick = generator.pick
    pick_skewed = generator.skewed
    maybe_replace = generator.mostly
    escrows = [
        generator.escrow(order_id) for order_id in [*generator.orders[:-6], 8888]
    ]
    customer_by_order = {escrow[0]: escrow[3] for escrow in escrows}
    prices = [0.1, 2.5, 9.99, 29.0, 0.0, -1.0]
    return {
        "product": [
            (product_id, name, pick(prices))
            for product_id, name in zip(generator.products, PRODUCT_NAMES)
        ],
        "category": list(zip(generator.categories, CATEGORY_NAMES)),
        "productcategory": [
            (
                link_id,
                maybe_replace(pick(generator.products), 7777),
                maybe_replace(
                    pick(generator.categories[:9] + generator.categories[11:]), 6666
                ),
            )
            for link_id in generator.ids(55)
        ],
        "store_order": [
            generator.store_order(order_id) for order_id in generator.orders
        ],
        "productinorder": [
            (
                line_id,
                maybe_replace(pick([1, 2, 3]), None, 0, -2, 2**31 - 1),
                product_id,
                maybe_replace(pick(generator.orders[4:]), 5555),
            )
            for line_id in generator.ids(600)
            for product_id in [
                maybe_replace(pick_skewed(generator.products[:-3]), 7777)
            ]
        ],
        "app_user": [
            (user_id, "Ana", maybe_replace("Reed", "", "s" * 257), pick_skewed(EMAILS))
            for user_id in generator.users
        ],
        "userrole": [
            (
                link_id,
                maybe_replace(pick(generator.users), 4444),
                maybe_replace(pick([1, 2]), 3, 9),
            )
            for link_id in generator.ids(24)
        ],
        "escrow": escrows,
        "chain_block": generator.with_copies(
            [generator.block(block_number) for block_number in generator.ids(90)]
        ),
        "catalog_upload": [
            (upload_id, ts, None, generator.catalog_file())
            for upload_id, ts, _ in generator.logged(90)
        ],
        "order_event": generator.with_copies(
            [
                entry + generator.event(customer_by_order)
                for entry in generator.logged(600)
            ]
        ),
        "api_request": generator.with_copies(
            [entry + generator.request() for entry in generator.logged(900)]
        ),
    }
