"""Plain-Python statements of what the forecast and observation jobs return, used to
check the Spark jobs row for row on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import xml.etree.ElementTree as ET
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

LOCAL = ZoneInfo("Asia/Bangkok")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MEASURES = ["tc", "rh", "slp", "rain", "ws10m", "wd10m", "ws925", "wd925", "ws850", "wd850", "ws700", "wd700",
            "ws500", "wd500", "ws200", "wd200", "cloudlow", "cloudmed", "cloudhigh"]
LABELS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        s = v.strip()
        return float(s) if DECIMAL.match(s) else None
    return None


def text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def compass(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    return LABELS[int(math.floor(((x % 360.0) + 11.25) % 360.0 / 22.5))]


def loads(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def flatten(replies: list[dict]) -> list[dict]:
    out, seen = [], set()
    for r in replies:
        if r["reply_id"] in seen:
            continue
        seen.add(r["reply_id"])
        doc = loads(r["body"])
        if r["status"] != 200 or doc is None or not isinstance(doc, dict):
            continue
        blocks = doc.get("WeatherForecasts")
        if not isinstance(blocks, list):
            continue
        for bi, b in enumerate(blocks):
            fcs = b.get("forecasts") if isinstance(b, dict) else None
            if not isinstance(fcs, list):
                continue
            loc = b.get("location")
            for pi, f in enumerate(fcs):
                f = f if isinstance(f, dict) else {}
                d = f.get("data") if isinstance(f.get("data"), dict) else {}

                def coord(k, req):
                    if k in d:
                        return num(d[k])
                    if isinstance(loc, dict) and k in loc:
                        return num(loc[k])
                    return num(req)

                c = num(d.get("cond"))
                row = {"reply_id": r["reply_id"], "block": bi, "pos": pi, "coordinate_id": r["coordinate_id"],
                       "lat": coord("lat", r["req_lat"]), "lon": coord("lon", r["req_lon"]),
                       "time": text(d["time"]) if "time" in d else text(f.get("time"))}
                row.update({m: num(d.get(m)) for m in MEASURES})
                row["cond"] = int(c) if c is not None and c == math.floor(c) else None
                row["wdfn"] = text(d.get("wdfn"))
                row.update({k: r[k] for k in ("plan", "run_ts", "landed_at")})
                out.append(row)
    return out


def failed_fetches(replies: list[dict]) -> dict[tuple, tuple[set, set]]:
    fetches: dict[tuple, tuple[set, set]] = {}
    for r in replies:
        k = (r["coordinate_id"], r["plan"], r["run_ts"])
        all_ids, bad = fetches.setdefault(k, (set(), set()))
        all_ids.add(r["reply_id"])
        if r["status"] != 200 or loads(r["body"]) is None:
            bad.add(r["reply_id"])
    return {k: v for k, v in fetches.items() if v[1]}


def instant(s):
    if s is None:
        return None
    s = s.strip()
    if not re.match(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$", s):
        return None
    try:
        t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc)


def loaded_rows(replies: list[dict], plan: str) -> list[dict]:
    replies = [r for r in replies if r["plan"] == plan]
    bad = failed_fetches(replies)
    rows = []
    for row in flatten(replies):
        if (row["coordinate_id"], row["plan"], row["run_ts"]) in bad:
            continue
        row["forecast_datetime"] = instant(row["time"])
        row["wdfn"] = row["wdfn"] if row["wdfn"] is not None else compass(row["wd10m"])
        stamp = row["run_ts"].replace(microsecond=0)
        row["created_at"] = row["updated_at"] = stamp
        rows.append(row)
    return rows


def winners(rows: list[dict], key) -> dict:
    best: dict = {}
    for row in rows:
        k = key(row)
        if None in k:
            continue
        o = (row["run_ts"], row["landed_at"], row["reply_id"], row["block"], row["pos"])
        if k not in best or o > best[k][0]:
            best[k] = (o, row)
    return {k: v[1] for k, v in best.items()}


STORED_COLS = ["coordinate_id", "forecast_datetime"] + MEASURES + ["cond", "wdfn", "created_at", "updated_at"]


def hourly_after_load(tables_dir: str) -> list[tuple]:
    stored = {(r["coordinate_id"], r["forecast_datetime"]): r for r in table(tables_dir, "weather_forecast")}
    win = winners(loaded_rows(table(tables_dir, "forecast_replies"), "hourly"),
                  lambda r: (r["coordinate_id"], r["forecast_datetime"]))
    stored.update(win)
    return [tuple(r[c] for c in STORED_COLS) for r in stored.values()]


def daily_after_load(tables_dir: str) -> list[tuple]:
    rows = loaded_rows(table(tables_dir, "forecast_replies"), "daily")
    for r in rows:
        r["forecast_date"] = r["forecast_datetime"].astimezone(LOCAL).date() if r["forecast_datetime"] else None
    win = winners(rows, lambda r: (r["coordinate_id"], r["forecast_date"]))
    cols = ["coordinate_id", "forecast_date"] + STORED_COLS[2:]
    return [tuple(r[c] for c in cols) for r in win.values()]


# Observations ---------------------------------------------------------------------------

OBS = [("MeanSeaLevelPressure", "slp"), ("Temperature", "tc"), ("MaxTemperature", "max_tc"),
       ("MinTemperature", "min_tc"), ("RelativeHumidity", "rh"), ("WindDirection", "wd10m"),
       ("WindSpeed", "ws10m"), ("Rainfall", "rain")]


def clean(v) -> str:
    return ("" if v is None else (v if isinstance(v, str) else json.dumps(v))).strip()


def nonempty(v) -> bool:
    return isinstance(v, (dict, list)) and len(v) > 0


def parse_observations(replies: list[dict]) -> list[dict]:
    out = []
    for r in replies:
        ct = (r["content_type"] or "").lower()
        if "json" in ct:
            doc = loads(r["body"])
            if not isinstance(doc, dict):
                continue
            stations = next((doc[k] for k in ("Stations", "stations", "data") if isinstance(doc.get(k), list)), [])
            for si, st in enumerate(stations):
                if not isinstance(st, dict):
                    continue
                obs = st.get("Observation") if nonempty(st.get("Observation")) else (
                    st.get("Observations") if nonempty(st.get("Observations")) else [])
                obs = [obs] if isinstance(obs, dict) else obs
                for oi, o in enumerate(obs):
                    if not isinstance(o, dict):
                        continue
                    row = {"reply_id": r["reply_id"], "station_pos": si, "obs_pos": oi,
                           "station_name_th": clean(st.get("StationNameThai")), "province": clean(st.get("Province")),
                           "date": clean(o.get("DateTime"))}
                    row.update({c: num(o.get(k)) for k, c in OBS})
                    out.append(row)
        else:
            try:
                root = ET.fromstring(r["body"])
            except (ET.ParseError, TypeError):
                continue
            for si, st in enumerate(root.iterfind(".//Stations/Station")):
                for oi, o in enumerate(st.findall("Observation")):
                    row = {"reply_id": r["reply_id"], "station_pos": si, "obs_pos": oi,
                           "station_name_th": clean(st.findtext("StationNameThai")),
                           "province": clean(st.findtext("Province")), "date": clean(o.findtext("DateTime"))}
                    row.update({c: num(o.findtext(k)) for k, c in OBS})
                    out.append(row)
    return out


def observation_time(s: str):
    t = instant(s)
    if t is not None:
        return t
    if re.match(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$", s or ""):
        try:
            return dt.datetime.fromisoformat(s).replace(tzinfo=LOCAL).astimezone(dt.timezone.utc)
        except ValueError:
            return None
    return None


def observations_after_load(tables_dir: str) -> list[tuple]:
    replies = table(tables_dir, "observation_replies")
    fetched = {r["reply_id"]: r["fetched_at"] for r in replies}
    rows = parse_observations(replies)
    rows.sort(key=lambda x: (fetched[x["reply_id"]], x["reply_id"], x["station_pos"], x["obs_pos"]))
    kept, seen = [], set()
    for x in rows:
        t = observation_time(x["date"])
        k = (x["station_name_th"], t)
        if t is not None and k in seen:
            continue
        seen.add(k)
        kept.append((x["station_name_th"], x["province"], t) + tuple(x[c] for _, c in OBS))
    return kept
