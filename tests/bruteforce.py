"""Slow, literal pandas versions of the survey pipelines, used only to test the Spark plans.

The backfill here is the per-taxon loop over all samples; local times are converted
with ``zoneinfo`` and the zone lookup scans the boxes one by one.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd

PROJECTS = {"NRS", "NRS Ichthyoplankton", "NWS", "IIOE"}
UTC = timezone.utc


def read(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def clean(s: pd.Series) -> pd.Series:
    out = s.map(lambda v: v.strip(" ") if isinstance(v, str) else None)
    return out.map(lambda v: None if v == "" else v)


def nautical(lon):
    n = int(np.floor(lon / 15 + 0.5))
    return f"Etc/GMT-{n}" if n > 0 else (f"Etc/GMT+{-n}" if n < 0 else "Etc/GMT")


def zone_of(lat, lon, boxes):
    for b in boxes:
        if b[0] <= lat < b[1] and b[2] <= lon < b[3]:
            return b[4]
    return nautical(lon)


def local_to_utc(local: datetime, tz: str) -> datetime:
    """Naive UTC time of a naive local time; skipped times go to the change, repeated to the later."""
    z = ZoneInfo(tz)
    a = local.replace(tzinfo=z, fold=0).astimezone(UTC)
    b = local.replace(tzinfo=z, fold=1).astimezone(UTC)

    def back(u):
        return u.astimezone(z).replace(tzinfo=None)
    if back(a) != local or back(b) != local:
        lo, hi = min(a, b), max(a, b)
        t = lo.replace(second=0, microsecond=0)
        while t <= hi:
            if t >= lo - timedelta(minutes=1) and back(t) >= local:
                return t.replace(tzinfo=None)
            t += timedelta(minutes=1)
        return hi.replace(tzinfo=None)
    return max(a, b).replace(tzinfo=None)


def first_word(v):
    return v.split(" ")[0] if isinstance(v, str) else None


def binomial(genus, species):
    g, s = first_word(genus), first_word(species)
    return f"{g if g is not None else 'NA'} {s if s is not None else 'NA'}"


def station_samples(root, flag):
    t = read(root, "station_trips")
    for c in ["trip_code", "sampletype", "projectname", "stationname", "stationcode"]:
        t[c] = clean(t[c])
    t = t[t.sampletype.map(lambda v: isinstance(v, str) and flag in v)]
    t = t[t.projectname.isin(PROJECTS)]
    t = t[t.latitude.notna() & t.longitude.notna() & t.sampledatelocal.notna()]
    boxes = list(read(root, "zone_boxes").itertuples(index=False, name=None))
    t = t.rename(columns={"trip_code": "BGCcode", "stationname": "Station", "latitude": "Latitude",
                          "longitude": "Longitude", "sampledatelocal": "SampleDateLocal"})
    t["tz"] = [zone_of(a, b, boxes) for a, b in zip(t.Latitude, t.Longitude)]
    t["SampleDateUTC"] = [local_to_utc(l.to_pydatetime(), z) for l, z in zip(t.SampleDateLocal, t.tz)]
    t["clock"] = t.SampleDateLocal.map(lambda v: v.to_pydatetime())
    return t.reset_index(drop=True)


def tow_samples(root, flag):
    t = read(root, "tow_samples")
    t = t[t.sampletype.map(lambda v: isinstance(v, str) and flag in v)].copy()
    vals = [None if pd.isna(v) else v.tz_convert(None).to_pydatetime() for v in t.sampledateutc]
    t["SampleDateUTC"] = pd.Series(vals, index=t.index, dtype=object)
    t = t.rename(columns={"sample": "Sample", "trip_code": "BGCcode", "latitude": "Latitude", "longitude": "Longitude"})
    def part(f):
        return pd.Series([None if v is None else f(v) for v in vals], index=t.index, dtype=object)
    t["Year"], t["Month"], t["Day"] = part(lambda v: v.year), part(lambda v: v.month), part(lambda v: v.day)
    t["Time_24hr"] = part(lambda v: v.strftime("%H:%M:%S"))
    t["clock"] = pd.Series(vals, index=t.index, dtype=object)
    return t.reset_index(drop=True)


def counts(root, survey):
    table, key, value = {"station_phyto": ("station_phyto_counts", "trip_code", "cell_l"),
                         "tow_phyto": ("tow_phyto_counts", "sample", "phyto_abundance_m3"),
                         "station_zoo": ("station_zoo_counts", "trip_code", "zoop_abundance_m3"),
                         "tow_zoo": ("tow_zoo_counts", "sample", "zoop_abundance_m3")}[survey]
    c = read(root, table)
    out = pd.DataFrame({"key": clean(c[key]), "TaxonName": clean(c.taxon_name), "TaxonGroup": clean(c.taxon_group),
                        "Genus": clean(c.genus), "Species": clean(c.species), "value": c[value]})
    return out


def changelog(root, survey):
    c = read(root, "taxon_changelog")
    c = c[c.survey == survey]
    return pd.DataFrame({"TaxonName": clean(c.taxon_name), "StartDate": c.startdate,
                         "ParentName": clean(c.parent_name)}).reset_index(drop=True)


def any_match(v, pats):
    import re
    return isinstance(v, str) and any(re.search(p, v) for p in pats)


def _gsum(df, keys, col="value"):
    return df.groupby(keys, dropna=False, sort=False)[col].sum(min_count=0).reset_index()


def survey(root, name):
    phyto = name.endswith("phyto")
    station = name.startswith("station")
    flag = "P" if phyto else "Z"
    samples = station_samples(root, flag) if station else tow_samples(root, flag)
    key = "BGCcode" if station else "Sample"
    samples = samples.rename(columns={key: "key"})
    obs = counts(root, name)
    log = changelog(root, name)
    changed = set(log.TaxonName[log.TaxonName.notna() & log.ParentName.notna() & (log.TaxonName != log.ParentName)])
    if phyto:
        base = obs[~obs.TaxonGroup.isin(["Ciliate", "Other"])]
        stable_p = ["/", "cf.", "complex", "type"]
        tracked_p = ["/", "complex", "type"] if station else stable_p
    else:
        base = obs[obs.TaxonGroup.isin(["Copepod", "Ciliophora", "Cladoceran"]) |
                   obs.TaxonName.map(lambda v: any_match(v, ["Dolio"]))]
        if name == "station_zoo":
            base = base.assign(TaxonGroup=base.TaxonGroup.map(lambda g: "Tintinnid" if g == "Ciliophora" else g))
        stable_p = tracked_p = ["cf.", "grp"]
    base = base.assign(Binomial=[binomial(g, s) for g, s in zip(base.Genus, base.Species)])

    def species_ok(df, pats):
        return df[df.Species.notna() & (df.Species != "spp.") & ~df.Species.map(lambda v: any_match(v, pats))]
    is_tracked = base.TaxonName.map(lambda v: v in changed)
    stable = species_ok(base[~is_tracked], stable_p)
    tracked = species_ok(base[is_tracked], tracked_p)
    taxon = ["Binomial"] if phyto else ["TaxonGroup", "Binomial"]
    if station:
        a2 = ["BGCcode", "Station", "Latitude", "Longitude", "SampleDateUTC"]
        a3 = a2 if phyto else ["Latitude", "Longitude", "SampleDateUTC"]
    elif phyto:
        a2 = a3 = ["BGCcode", "Latitude", "Longitude", "SampleDateUTC", "Year", "Month", "Day", "Time_24hr"]
    else:
        a2 = a3 = ["Latitude", "Longitude", "SampleDateUTC"]
    # stable branch
    st = _gsum(stable, ["key"] + taxon)
    st = st.merge(samples, on="key", how="left")
    if station:
        st["BGCcode"] = st["key"]
    if name == "tow_zoo":
        st = st[st.TaxonGroup.notna()]
    parts = [_gsum(st, a2 + taxon)]
    # tracked branch
    on = "Binomial" if name == "tow_phyto" else "TaxonName"
    dated = tracked.merge(log[["TaxonName", "StartDate"]].rename(columns={"TaxonName": on}), on=on, how="left")
    tt = _gsum(dated, ["key", "StartDate"] + taxon)
    for b in tt.Binomial.unique():
        rows = tt[tt.Binomial == b]
        order = ["key", "StartDate"] + ([] if phyto else ["TaxonGroup"])
        first = rows.sort_values(order, na_position="last", kind="stable").iloc[0]
        spec = samples.merge(rows, on="key", how="left")
        if station:
            spec["BGCcode"] = spec["key"]
        missing = spec.value.isna()
        spec.loc[missing, "StartDate"] = first.StartDate
        spec.loc[missing, "Binomial"] = b
        if not phyto:
            spec.loc[missing, "TaxonGroup"] = first.TaxonGroup
        start = spec.StartDate.map(lambda d: None if pd.isna(d) else datetime(d.year, d.month, d.day))
        before = [s is not None and c is not None and not pd.isna(c) and s > c for s, c in zip(start, spec.clock)]
        spec.loc[missing & pd.Series(before, index=spec.index), "value"] = -999.0
        spec = spec[spec.value.notna()]
        if len(spec):
            parts.append(_gsum(spec, a2 + taxon))
    allp = pd.concat(parts, ignore_index=True)
    best = allp.groupby(a3 + taxon, dropna=False, sort=False)["value"].max().reset_index()
    if name == "tow_phyto":
        best["value"] = best.value.map(lambda v: v if v == -999 else v / 1000)
    if name == "tow_zoo":
        best["TaxonGroup"] = best.TaxonGroup.map(lambda g: "Tintinnid" if g == "Ciliophora" else g)
    cols = ["Latitude", "Longitude", "SampleDateUTC"] + taxon + ["value"]
    out = best[cols]
    if not station:
        raw = samples.merge(obs, on="key", how="left")
        if phyto:
            m = raw[raw.TaxonName.isna()]
            out = pd.concat([out, pd.DataFrame({"Latitude": m.Latitude, "Longitude": m.Longitude,
                                                "SampleDateUTC": m.SampleDateUTC, "Binomial": "No taxa",
                                                "value": m.value})], ignore_index=True)
        else:
            m = raw[raw.TaxonGroup.isna()][["Latitude", "Longitude", "SampleDateUTC"]].drop_duplicates()
            out = pd.concat([out, m.assign(TaxonGroup="No taxa", Binomial="No taxa", value=np.nan)], ignore_index=True)
    return out


def as_bag(rows):
    from collections import Counter

    def norm(v):
        if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
            return None
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime()
        if isinstance(v, float):
            return round(v, 6)
        return v
    return Counter(tuple(norm(v) for v in r) for r in rows)
