"""Generate small synthetic input tables with edge cases that the sample tables rarely contain.

These include timestamps one microsecond either side of every window boundary, a DST transition, a
reading delivered hundreds of times, corrections that change a reading's station name, gauges densely
clustered and on both sides of the antimeridian, multi-chunk files, and deliberately malformed text.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from raintide.sources.tables import SCHEMAS
from tests.builders import build_arrow_table

START = datetime(2024, 6, 12)
DST_TRANSITION = datetime(2024, 3, 10)
STATION_NAMES = [
    "Torre",
    "Torre",
    'Lagoa "Velha", Sul',
    " Açude ",
    "Ponte",
    "\N{WATER WAVE}",
    "ｚ",
    "Ilha",
]
EDGE_CASE_NAMES = [None, "", "torre", "Acude", "PONTE "]
RISK_CLASSES = ["Baixo", "Moderado", "Moderado Alto", "Alto"]
HEADER = "cidade,codestacao,datahora,id_sensor,latitude,longitude,nome,offset,qualificacao,uf,valor"
HOUR = timedelta(hours=1)


def _generate_gauges(rng: random.Random) -> list[dict]:
    def jitter_coordinates(
        latitude: float, longitude: float, max_offset: float
    ) -> tuple[float, float]:
        wrapped_longitude = (
            longitude + rng.uniform(-max_offset, max_offset) + 180
        ) % 360 - 180
        return round(latitude + rng.uniform(-max_offset, max_offset), 5), round(
            wrapped_longitude, 5
        )

    coordinates = [jitter_coordinates(-8, -35, 0.09) for _ in range(14)]
    coordinates += [(-8.0, -35.0)] * 8 + [(None, -35.0), (-8.0, None)]
    coordinates += [jitter_coordinates(65, 180, 0.08) for _ in range(6)]
    coordinates += [jitter_coordinates(-8.03, -35.05, 0.003) for _ in range(120)]
    return [
        {
            "codestacao": f"G{index:03d}",
            "nome": (
                STATION_NAMES[index] if index < len(STATION_NAMES) else f"Posto {index}"
            ),
            "cidade": rng.choice(["NORTE", "NORTE", "SUL", None]),
            "uf": rng.choice(["PE", "PE", "PE", "XN", None]),
            "latitude": latitude,
            "longitude": longitude,
            "polled": index % 5 != 4,
            "scored": index % 6 != 1,
        }
        for index, (latitude, longitude) in enumerate(coordinates)
    ]


def _generate_rain_value(rng: random.Random) -> float | None:
    return rng.choice(
        [0.0, 0.0, -0.0, 0.2, 0.2, 1.0, 2.5, 5.0, 0.1234567891, 41.0, -9.9, None]
    )


def _generate_deliveries(rng: random.Random, gauges: list[dict]) -> list[dict]:
    jitter_offsets = [timedelta(0)] * 6 + [
        timedelta(microseconds=step) for step in (-1, 1)
    ]
    intervals = [
        timedelta(minutes=n) for n in (1, 10, 10, 10, 10, 50, 60, 110, 120, 360, 370)
    ]
    delays = [
        timedelta(minutes=n) for n in (0, 1, 5, 5, 5, 30, 60, 130, 1500, 3000, -20)
    ]
    rows = []

    def add_delivery(
        gauge: dict, time: datetime, valor: float | None, **overrides
    ) -> None:
        stored_at = min(time + rng.choice(delays), START + 116 * HOUR)
        reading = {
            "datahora": time,
            "stored_at": stored_at,
            "valor": valor,
            "id_sensor": 10,
        }
        rows.append(
            {
                **gauge,
                **reading,
                "qualificacao": rng.choice([0, 4, 2, None]),
                **overrides,
            }
        )

    for gauge in [
        *gauges[:18],
        *gauges[22:36],
        {"codestacao": "STRAY", "nome": "Ponte"},
    ]:
        time = START + rng.choice([0, 0, 30]) * HOUR
        end = START + rng.choice([40, 116, 116, 124]) * HOUR
        while time < end:
            event_time = time + rng.choice(jitter_offsets)
            add_delivery(gauge, event_time, _generate_rain_value(rng))
            while rng.random() < 0.2:
                name = rng.choice(
                    [gauge["nome"]] * 12 + STATION_NAMES + EDGE_CASE_NAMES
                )
                add_delivery(gauge, event_time, _generate_rain_value(rng), nome=name)
            time += rng.choice(intervals)
    for step in range(30):
        add_delivery(
            gauges[0],
            DST_TRANSITION + step * timedelta(minutes=10),
            _generate_rain_value(rng),
        )
    for gauge, repeats in ((gauges[40], 5), (gauges[41], 6), (gauges[42], 9)):
        for step in range(repeats):
            add_delivery(gauge, START + 13 * step * HOUR, 3.0)
    for step in range(60):
        for gauge in (gauges[18], gauges[19], gauges[43]):
            add_delivery(gauge, START + step * HOUR, _generate_rain_value(rng))
        add_delivery(gauges[44], START + step * HOUR, 0.1)
    for _ in range(400):
        add_delivery(
            gauges[0], START + 50 * HOUR, rng.choice([1.0, 1.0, 1.0, 2.0, None])
        )

    rows.sort(key=lambda row: row["stored_at"] + rng.uniform(-3, 3) * HOUR)
    return [{**row, "seq": 2**60 + 3 * index} for index, row in enumerate(rows)]


def _generate_responses(rng: random.Random, gauges: list[dict]) -> list[dict]:
    info_bodies = [
        '{"Info": "Nenhum resultado foi encontrado aqui"}',
        '{"Info": "nenhum resultado foi encontrado"}',
        '{"Info": null}',
    ]
    invalid_bodies = [
        None,
        "",
        " [ ] ",
        "{\n}",
        "<html>",
        "12",
        '"text"',
        "null",
        "[1, null]",
        "{'a': 1}",
    ]

    def generate_item(gauge: dict, landed_at: datetime) -> dict:
        time = (
            landed_at.replace(minute=0)
            - rng.choice([0, 1, 1, 2, 3, 26, 50, -30]) * HOUR
        )
        time_text = rng.choice(
            [f"{time}"] * 6 + [f"{time}.75", time.isoformat(), "2024-02-30 10:00:00"]
        )
        fields = {
            **{
                name: gauge[name]
                for name in ("codestacao", "nome", "cidade", "latitude")
            },
            "datahora": time_text,
            "id_sensor": rng.choice([10] * 6 + [20]),
            "uf": rng.choice(["PE"] * 6 + ["pe"]),
            "qualificacao": rng.choice(["0004", "0", "x"]),
            "valor": rng.choice([_generate_rain_value(rng)] * 9 + ["falha"]),
            "extra": {"valor": [1, {"codestacao": "X"}]},
        }
        return {name: value for name, value in fields.items() if rng.random() > 0.03}

    def generate_body(gauge: dict, landed_at: datetime) -> str | None:
        items = [generate_item(gauge, landed_at) for _ in range(rng.randint(1, 6))]
        array_json = json.dumps(items, indent=rng.choice([None, 1]))
        object_json = json.dumps(items[0])
        mixed_json = json.dumps([7, *items, None, [items[0]]])
        malformed = [
            array_json[:-3],
            array_json + " x",
            array_json + "]",
            f"{object_json},{object_json}",
            object_json * 2,
        ]
        return rng.choice(
            [array_json] * 30
            + [object_json, mixed_json] * 3
            + info_bodies
            + invalid_bodies
            + malformed
        )

    rows = []
    for seq in range(400):
        gauge = rng.choice(gauges[:1] * 3 + gauges[:6])
        landed_at = START + 100 * HOUR + seq * timedelta(minutes=6)
        status = rng.choice([200] * 7 + [399, 400, 503, None])
        envelope = {"seq": seq**2, "landed_at": landed_at, "http_status": status}
        rows.append(
            {
                **envelope,
                "codestacao": gauge["codestacao"],
                "body": generate_body(gauge, landed_at),
            }
        )
    return rows


def _join_lines(rng: random.Random, lines: list[str]) -> str:
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])


def _generate_rain_files(rng: random.Random, gauges: list[dict]) -> list[dict]:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = "," in text or '"' in text or rng.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_csv(
        day: int, row_count: int = 60, header: str = HEADER, **last_row_overrides
    ) -> str:
        lines = ["", header]
        for index in range(row_count):
            minute = rng.randrange(-30, 1440, 10)
            time = datetime(2024, 6, day) + timedelta(
                minutes=minute, seconds=rng.choice([0, 0.5])
            )
            row = {
                **rng.choice(gauges[:8]),
                "datahora": time,
                "valor": _generate_rain_value(rng),
                "id_sensor": 10,
            }
            row.update(
                qualificacao="0004",
                **(last_row_overrides if index == row_count - 1 else {}),
            )
            lines.append(
                ",".join(format_field(row.get(name)) for name in header.split(","))
            )
        noise_lines = ["", lines[-1], "=======", lines[2].rpartition(",")[0]]
        return _join_lines(rng, [*lines[:3], *noise_lines, *lines[3:]])

    files = {f"chuva_a_2024-06-{day}.csv": generate_csv(day) for day in range(12, 18)}
    files |= {
        "chuva_b_2024-06-12.csv": generate_csv(
            12, header="valor,lote,nome,datahora,codestacao"
        ),
        "chuva_b_2024-06-13.csv": generate_csv(13, 4100),
        "chuva_b_2024-06-14.csv": generate_csv(14, 2100) + "\n" + "x," * 11,
        "chuva_b_2024-06-15.csv": generate_csv(15, nome="Ponte", valor="NaN"),
        "chuva_c_2024-06-15.csv": generate_csv(15, nome="Ilha", datahora="2024-06-15"),
        "chuva_b_2024-06-16.csv": generate_csv(16),
        "chuva_c_2024-06-16.csv": generate_csv(16, nome="Ilha", valor="1d"),
        "chuva_d_2024-06-16.csv": generate_csv(
            16, header="codestacao,nome,datahora,Valor"
        ),
        "chuva_a_2024-06-16_copia.csv": generate_csv(16),
        "chuva_e_2024-06-14_salvo_2024-06-16.csv": generate_csv(14),
        "chuva_a_2024-02-30.csv": generate_csv(12),
        "chuvaXa_2024-06-12.csv": generate_csv(12),
        "chuva_a_2024-06-12.csv.bak": generate_csv(12),
        "chuva_f_2024-06-12.csv": "",
        "chuva_g_2024-06-12.csv": "\r\n\n",
        "chuva_h_2024-06-12.csv": HEADER,
    }
    return [{"file_name": name, "content": text} for name, text in files.items()]


def _compute_tide_height(time: datetime) -> float:
    return round(1.2 + 1.3 * math.sin((time - START) / HOUR * 2 * math.pi / 12.4206), 1)


def _generate_tide_files(rng: random.Random) -> list[dict]:
    def generate_lines(
        hour_count: int, template: str = "{time};{comma}", start: datetime = START
    ) -> list[str]:
        lines = []
        for step in range(hour_count):
            for _ in range(rng.choice([0] + [1] * 15 + [2])):
                time = (
                    start + step * HOUR + timedelta(minutes=rng.choice([0, 0, 0, 30]))
                )
                height = rng.choice([str(_compute_tide_height(time))] * 12 + [""])
                lines.append(
                    template.format(
                        time=time, point=height, comma=height.replace(".", ",")
                    )
                )
        return lines

    def add_merge_conflicts(clean_lines: list[str]) -> list[str]:
        lines = []
        for offset in range(0, len(clean_lines), 9):
            chunk = clean_lines[offset : offset + 9]
            incoming_lines = [
                line[:20] + rng.choice([line[20:], "9,9", "?"]) for line in chunk[2:]
            ]
            conflict_block = [
                "<<<<<<< a",
                *chunk[:6],
                "=======",
                *incoming_lines,
                ">>>>>>> b",
            ]
            noise_line = rng.choice(
                ["=======", "<<<<", " <<<<", "  ", "", "sem data;1,0"]
            )
            lines += rng.choice(
                [chunk, conflict_block, conflict_block, [*chunk, noise_line]]
            )
        return lines

    header = "Hora_Exata;Altura_m"
    files = {
        "mare_publicada.csv": [" ", header, *generate_lines(130), ""],
        "mare_em_edicao.csv": [
            "<<<<",
            header,
            "====",
            header,
            ">>>>",
            *add_merge_conflicts(generate_lines(130)),
        ],
        "mare_longa.csv": [
            header,
            *add_merge_conflicts(generate_lines(3000, start=DST_TRANSITION)),
        ],
        "mare_quase.csv": [header, *generate_lines(2100), "2024-13-01 00:00:00;1"],
        "mare_larga.csv": [header, *generate_lines(2100), f"{START};1;2"],
        "mare_virgula.csv": [
            "datahora,altura",
            *generate_lines(400, '{time},"{comma}"'),
        ],
        "mare_cortada.csv": ["datahora,AM", *generate_lines(20, "{time};x,{point}")],
        "mare_trocada.csv": [
            '"AM";Fonte;datahora',
            *generate_lines(30, '{point};"a;b";{time}'),
        ],
        "mare_antiga.csv": [header, *generate_lines(60, start=datetime(1969, 12, 30))],
        "mare_outra.csv": ["Quando;Cota", *generate_lines(5)],
        "mare_marcas.csv": ["<<<<", ">>>>"],
        "mare_vazia.csv": [],
    }
    return [
        {"file_name": name, "content": _join_lines(rng, lines)}
        for name, lines in files.items()
    ]


def _generate_hourly_tide(rng: random.Random) -> list[dict]:
    hours = [
        start + step * HOUR for start in (DST_TRANSITION, START) for step in range(150)
    ]
    times = [
        hour + timedelta(minutes=rng.choice([0, 0, 0, 20]))
        for hour in hours
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    rng.shuffle(times)
    return [
        {
            "tide_order": order,
            "datahora": time,
            "am": rng.choice([_compute_tide_height(time)] * 8 + [2.0, None]),
        }
        for order, time in enumerate(times)
    ]


def _generate_history(rng: random.Random) -> list[dict]:
    hours = [
        start + step * HOUR
        for start in (DST_TRANSITION, START)
        for step in range(-30, 40)
    ]
    rows = []
    for name in [*STATION_NAMES[1:], "Gone", "", "Two\nLines"]:
        for hour in (hour for hour in hours if rng.random() < 0.9):
            vp = rng.choice(
                [0.0, 0.125, 1.015, 24.0, 30.005, 50.005, 45.0, 100.5, -3.0, None]
            )
            am = rng.choice([1.0, 1.0, 1.25, 2.0, -0.1, None])
            score = rng.choice([round((vp or 0) * (am or 0), 2)] * 8 + [30.0, None])
            risk_class = rng.choice(RISK_CLASSES * 3 + ["alto", None])
            key = {
                "data": f"{hour:%Y-%m-%d}",
                "hora_ref": f"{hour:%H}:00:00",
                "nomeestacao": name,
            }
            risk_fields = {
                "nivel_risco_valor": score,
                "classificacao_risco": risk_class,
            }
            rows.append({**key, "vp": vp, "am": am, **risk_fields})
    return rows


def _generate_flood_reports(rng: random.Random) -> list[dict]:
    rows = []
    for report_id in range(300):
        minutes = rng.choice([0, 0, 10, 30, 1e-7, 59.99])
        time = START + rng.randrange(-5, 120) * HOUR + timedelta(minutes=minutes)
        report = {
            "report_id": report_id,
            "reported_at": rng.choice([time] * 20 + [None]),
            "nomeestacao": rng.choice(STATION_NAMES * 3 + EDGE_CASE_NAMES),
        }
        rows += [report] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def write(output_dir: Path, seed: int = 1) -> None:
    """Generate every input table and write it to ``output_dir`` as Parquet."""
    rng = random.Random(seed)
    gauges = _generate_gauges(rng)
    tables = {
        "gauges": gauges,
        "rain_readings": _generate_deliveries(rng, gauges),
        "feed_payloads": _generate_responses(rng, gauges),
        "rain_files": _generate_rain_files(rng, gauges),
        "tide_files": _generate_tide_files(rng),
        "tide_hours": _generate_hourly_tide(rng),
        "risk_history": _generate_history(rng),
        "flood_reports": _generate_flood_reports(rng),
    }
    for name, rows in tables.items():
        pq.write_table(
            build_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
