"""Display strings and hotspot names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_decimal(x) -> Column:
    """A number with one decimal, as a report shows it; null stays null."""
    c = _col(x)
    return F.when(c.isNotNull(), F.format_string("%.1f", c))


def grouped(x, decimals: int) -> Column:
    """A number with comma thousands separators and a fixed number of decimals."""
    return F.format_number(_col(x), decimals)


def capitalize(text) -> Column:
    """First character upper-cased and the rest lower-cased."""
    t = _col(text)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def display_name(cluster_id, name, highway, poi_details) -> Column:
    """A readable hotspot name: the road name, else '<Class> near <first POI>', else an id."""
    nm, hw, pd = _col(name), _col(highway), _col(poi_details)
    first_poi = F.regexp_replace(F.substring_index(F.substring_index(pd, ",", 1), "(", 1),
                                 r"^\s+|\s+$", "")
    near = F.concat(capitalize(F.coalesce(hw, F.lit("None"))), F.lit(" near "), first_poi)
    arterial = F.concat(F.lit("Arterial Corridor (Cluster #"), _col(cluster_id).cast("string"), F.lit(")"))
    has_pois = pd.isNotNull() & (pd != F.lit(config.NO_POIS_TEXT)) & (F.length(pd) > 3)
    return (F.when(nm.isNotNull() & (nm != F.lit(config.UNNAMED_ROAD)), nm)
            .when(has_pois, near)
            .otherwise(arterial))
