"""Generate a small, seeded test warehouse that is far dirtier than real data.

Low-cardinality keys and values make ties, overlaps and duplicates common. Dates cluster around every query boundary,
codes repeat across articles and stores, and nullable columns often contain nulls. All names, identity documents,
contact details and malformed CSV lines are synthetic.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from tests.support import write_warehouse

BOUNDARY_DATES = [
    "2022-01-01",
    "2022-03-20",
    "2023-01-01",
    "2023-03-20",
    "2023-09-01",
    "2023-09-20",
    "2023-11-30",
    "2023-12-10",
    "2023-12-20",
    "2024-01-01",
    "2024-01-04",
    "2024-01-10",
    "2024-01-17",
    "2024-02-01",
    "2024-02-19",
    "2024-02-29",
    "2024-03-07",
    "2024-03-13",
    "2024-03-20",
    "2024-03-27",
]
NON_NULLABLE_COLUMNS = {
    "ticket_lines": {"ticket_id", "sale_day", "store_id", "item_id", "loaded_at"},
    "loyalty_moves": {"move_day", "loaded_at"},
    "stock_days": {"stock_day", "store_id", "item_id", "loaded_at"},
    "promotions": {"event_id", "item_id", "store_id"},
    "baselines": {"baseline_at", "item_id", "store_id"},
    "articles": {"item_id"},
    "stores": {"store_id", "store_code"},
    "members": {"member_id", "opted_out"},
    "affinity_scores": {"member_id", "subclass_id"},
    "campaign_items": {"campaign"},
    "audience_log": {"campaign", "launch_date", "member_id", "subclass_id"},
    "audience_holdout": {"campaign", "launch_date", "member_id", "subclass_id"},
}
UNIQUE_ID_TABLES = {"articles", "stores", "members"}
ARTICLES, MEMBERS, SUBCLASSES = 30, 240, 6

OLD_HEADER = "subclass_name,subclass_id,brand_name,member_id,doc_type,doc_number,masked_doc,phone,email"
NEW_HEADER = "member_id,subclass_id,email,phone,subclass_name"
INVALID_IDS = ["1.23E+04", "", "9" * 19, " 7", "٧"]
FILES = {
    "Flyer 01": [
        "Segm 5.csv",
        "Segm 3.1 - RICE, LONG.csv",
        "Segm 4.csv",
        "Segm 5.csv.bak",
        "Segm 3.1.CSV",
    ],
    "Flyer 04": [
        "Flyer 4, S3 - 0% FAT.csv",
        "Flyer 4, S5 - A, B - C.csv",
        "Flyer 4, s5 - A.csv",
        "no tag.csv",
    ],
    "Flyer 07": [
        "Flyer7 Activos - A.csv",
        "Flyer7 Abandonadores - A.csv",
        "Flyer7 Activos.csv",
    ],
    "Flyer 99": ["Segm 5.csv", "Featured list (1).csv"],
}


class _DirtyDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def day(self) -> date:
        if self.random() < 0.4:
            return date(2024, 1, 25) + timedelta(self.randrange(50))
        return date.fromisoformat(self.choice(BOUNDARY_DATES)) + timedelta(
            self.randint(-1, 1)
        )

    def arrival(self, event_date: date) -> datetime:
        return datetime.combine(
            event_date + timedelta(self.pick(0, 0, 0, 1, 40)),
            self.pick(time(0), time(23, 30)),
        )

    def store(self) -> int:
        return self.pick(1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 99)

    def item(self) -> int:
        return 1 if self.random() < 0.3 else self.randint(1, ARTICLES + 1)

    def member(self) -> int:
        return self.pick(1, self.randint(1, 40), self.randint(1, MEMBERS + 5))

    def stores(self):
        for store_id, store_code in enumerate([111, 101, 198, 100, 111, 316, 500], 1):
            business_unit = 1 if store_id == 6 else 2
            yield dict(
                store_id=store_id,
                store_code=store_code,
                store_name=f"No. {store_code}",
                business_unit=business_unit,
                district_id=1,
            )

    def articles(self):
        for item_id in range(1, ARTICLES + 1):
            subclass_id = item_id % SUBCLASSES
            history = [
                dict(
                    month=self.pick(
                        "2023-11-01",
                        "2023-11-01",
                        "2024-01-01",
                        "2024-02-01",
                        "2024-02-01",
                        None,
                    ),
                    tickets_per_1000=self.pick(0.5, 2.25, 7.0, float("nan"), None),
                    units=self.pick("1.5", 4, None),
                    net_amount=self.pick("10.01", -3, None),
                    basket=self.pick("Basic", "basic", "Ñandú", " ", None),
                )
                for _ in range(self.randrange(8))
            ]
            yield dict(
                item_id=item_id,
                sku=f"{item_id % 26:03d}",
                stat_code=f"{item_id // 2:02d}",
                item_name=self.pick("Rice", "rice ", "Té"),
                brand_name=self.pick("Acme", "acme", "Bolt", "Core", "Dune"),
                section_code=self.pick(1, 2, 3, 42),
                subclass_id=subclass_id,
                subclass_name=self.pick(
                    f"S{subclass_id}",
                    f"S{subclass_id}",
                    f"á{subclass_id}",
                    "no  Especificado",
                ),
                class_id=subclass_id // 2,
                class_name=self.pick("Dry", "Dry", "dry"),
                dept_name=self.pick("Food", "Home"),
                group_name="All",
                monthly_history=history,
            )

    def members(self):
        for member_id in range(1, MEMBERS + 1):
            yield dict(
                member_id=member_id,
                doc_type=self.pick("C", "c", "P"),
                doc_number=self.pick(f"{member_id:08d}", "07", ""),
                first_name=self.pick(
                    *["Ana"] * 6,
                    "No Disponible",
                    "No disponible",
                    "N A",
                    "NO DISPONIBLE",
                ),
                birth_date=self.pick("1919-01-01", "1980-05-05"),
                phone=self.pick(
                    f"0{self.randrange(250)}", f" 0{self.randrange(250)} ", "", "000"
                ),
                email=self.pick(
                    f"m{self.randrange(99)}@x.test",
                    f"M{self.randrange(99)}@X.test ",
                    "",
                    "017",
                ),
                has_chat=self.random() < 0.8,
                opted_out=self.random() < 0.1,
            )

    def trade(self) -> tuple[list, list, list]:
        ticket_lines = []
        loyalty_moves = []
        baselines = []
        for ticket_id in self.sample(range(1, 5000), 900):
            ticket_day, store_id = self.day(), self.store()
            for _ in range(self.pick(1, 2, 3, 8)):
                sale_day = ticket_day + timedelta(self.pick(*[0] * 9, 12))
                item_id = self.item()
                ticket_lines.append(
                    dict(
                        ticket_id=ticket_id,
                        sale_day=sale_day,
                        store_id=store_id,
                        item_id=item_id,
                        units=self.pick(1, 1, 2, "0.333", "2.5", 0, -1),
                        net_amount=self.pick(
                            100, 100, "10.50", "0.05", 0, -100, "250000.01"
                        ),
                        gross_amount=self.pick(122, "12.81", -122),
                        unit_cost=self.pick(60, "7.0001", "0.3333"),
                        loaded_at=self.arrival(sale_day),
                    )
                )
                for hour in self.pick([], [0], [0], [0, 23]):
                    baseline_at = datetime.combine(sale_day, time(hour))
                    units = self.pick(0, "0.4", "1.6", 4)
                    baselines.append(
                        dict(
                            baseline_at=baseline_at,
                            store_id=store_id,
                            item_id=item_id,
                            baseline_units=units,
                        )
                    )
            for _ in range(self.pick(0, 1, 1, 1, 2)):
                move_day = self.pick(*[ticket_day] * 7, self.day())
                loyalty_moves.append(
                    dict(
                        ticket_id=self.pick(*[ticket_id] * 19, -ticket_id),
                        member_id=self.member(),
                        move_day=move_day,
                        store_id=self.pick(store_id, store_id, store_id, self.store()),
                        movement_type=self.pick("RP", "RP", "RP", "rp", "XRP ", "AJ"),
                        loaded_at=self.arrival(move_day),
                    )
                )
        return ticket_lines, loyalty_moves, baselines

    def stock_days(self):
        for _ in range(260):
            stock_day = date(2024, 3, self.pick(18, 19, 19, 19, 20))
            yield dict(
                stock_day=stock_day,
                store_id=self.store(),
                item_id=self.item(),
                units=self.pick(0, 3, -3, 3, "0.5", "2.5", 45, 9999999, -9999999),
                shelf_price=self.pick("1.01", "1.02", "9.90", 12),
                status_code=self.pick(4, 4, 1),
                is_active=self.random() < 0.7,
                competitor_price=self.pick(None, None, "1.05", "1.25", "-2.35", 0),
                loaded_at=self.arrival(stock_day),
            )

    def promotions(self):
        for event_id in range(1, 110):
            start_date = self.day()
            duration_days = self.pick(0, 2, 6, 6, 13, 29, 30, 70, 364)
            offer_type = self.pick(9, 10, 11, 12, 14)
            event_name = self.pick("Sale", "sale", "Ésta", f"Event {event_id}")
            for _ in range(12):
                yield dict(
                    event_id=event_id,
                    event_name=event_name,
                    offer_type=offer_type,
                    offer_type_name=f"Type {offer_type}",
                    item_id=self.item(),
                    store_id=self.store(),
                    start_date=start_date,
                    end_date=start_date
                    + timedelta(
                        self.pick(*[duration_days] * 7, duration_days + 1, -1, -90)
                    ),
                    offer_price=self.pick("1.01", "1.02", "9.90", 15),
                    forecast_units=self.pick(0, 3, "7.25"),
                )

    def affinity_scores(self):
        for _ in range(900):
            subclass_id = self.randrange(SUBCLASSES + 1)
            score = self.pick(1, 3, 4, 5, 5, 6)
            yield dict(member_id=self.member(), subclass_id=subclass_id, score=score)

    def campaign_items(self):
        for flyer_number in range(1, 15):
            for _ in range(8 if flyer_number == 12 else 4):
                start_date = date(2024, 1, 4) + timedelta(7 * flyer_number - 7)
                item_id = self.randint(1, ARTICLES)
                yield dict(
                    campaign=f"Flyer {flyer_number:02d}",
                    start_date=start_date,
                    end_date=start_date + timedelta(self.pick(6, 6, 6, 9)),
                    sku=self.pick(*[f"{item_id % 26:03d}"] * 5, "001", str(item_id)),
                    stat_code=f"{item_id // 4:02d}",
                )

    def audience_log(self):
        for _ in range(700):
            campaign, launch_date = self.pick(
                ("Flyer 08", "2024-02-22"),
                ("FLYER 08", "2024-02-23"),
                ("Flyer 08", "2024-02-23"),
                ("a/b=1 %", "2024-01-04"),
                ("", "2024-03-07"),
            )
            yield dict(
                campaign=campaign,
                launch_date=launch_date,
                subclass_id=self.pick(1, 1, 2, 3, 77),
                profile=self.pick("ACTIVE", "LAPSED", "LAPSED", ""),
                member_id=self.member(),
                doc_type="C",
                doc_number=self.pick("001", "002"),
                email=self.pick(
                    "",
                    " ",
                    'a"b,c@x.test',
                    "A@x.test",
                    "a@x.test",
                    " a@x.test",
                    "two\nlines",
                    "#x\\",
                ),
                phone=self.pick("", "007", "7", "null"),
            )

    def audience_holdout(self):
        for row in list(self.audience_log())[::5]:
            yield {
                column: row[column]
                for column in (
                    "campaign",
                    "launch_date",
                    "subclass_id",
                    "profile",
                    "member_id",
                )
            }

    def audience_files(self):
        for folder, file_names in FILES.items():
            header = OLD_HEADER if folder == "Flyer 01" else NEW_HEADER
            for file_name in file_names:
                for line_no in range(2, 30):
                    member_id = self.member()
                    values = {
                        "member_id": self.pick(
                            *[str(member_id)] * 8, f'"00{member_id}"', *INVALID_IDS
                        ),
                        "subclass_id": self.pick("1", "1", "2", "03", "4", "-1"),
                        "phone": self.pick("0099", '""', " 1 "),
                        "email": self.pick("a@x.test", "", '"a,""b""@x.test"', "a\\"),
                    }
                    text = ",".join(
                        values.get(field, self.pick("C", '"A, B"', ""))
                        for field in header.split(",")
                    )
                    malformed_lines = [
                        "",
                        header,
                        f"{text},x",
                        text.rpartition(",")[0],
                        f'{text}"',
                        f'"{text}',
                    ]
                    line = self.pick(*[text] * 20, *malformed_lines)
                    yield dict(
                        folder=folder,
                        file_name=file_name,
                        line_no=line_no,
                        header_text=header,
                        line_text=line,
                    )

    def roughen(self, table: str, rows) -> list[dict]:
        rows_with_nulls = [
            {
                column: (
                    None
                    if column not in NON_NULLABLE_COLUMNS[table]
                    and self.random() < 0.06
                    else row[column]
                )
                for column in row
            }
            for row in rows
        ]
        return (
            rows_with_nulls
            if table in UNIQUE_ID_TABLES
            else rows_with_nulls
            + self.choices(rows_with_nulls, k=len(rows_with_nulls) // 8)
        )


def write_dirty_warehouse(folder: Path, seed: int = 3) -> str:
    """Write the warehouse with injected nulls and duplicates, and return its path."""
    generator = _DirtyDataGenerator(seed)
    tables = dict(
        zip(
            ["ticket_lines", "loyalty_moves", "baselines"],
            generator.trade(),
            strict=True,
        )
    )
    tables |= {
        name: getattr(generator, name)()
        for name in NON_NULLABLE_COLUMNS
        if name not in tables
    }
    dirty_tables = {
        name: generator.roughen(name, rows) for name, rows in tables.items()
    }
    return write_warehouse(
        folder, audience_files=list(generator.audience_files()), **dirty_tables
    )
