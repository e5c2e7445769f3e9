"""Reference SQL (DuckDB dialect) stating what several jobs return, used by the test suite to
check the Spark jobs against an independent engine over the same raw tables (registered as
views under their table names).

Helpers below expand the number-parsing rules into plain SQL expressions.
"""

from __future__ import annotations

_NUM_BODY = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def _num(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '{_NUM_BODY}', 1), '') AS DOUBLE)"


def _cnum(x: str) -> str:
    return _num(f"replace({x}, ',', '.')")


def _integral(d: str, t: str = "INTEGER") -> str:
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS {t}) END)"


def _file_year(path: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({path}, '_(\\d+)[^_/]*$', 1), '') AS INTEGER)"


def _month(d: str) -> str:
    return f"(CASE WHEN regexp_matches({d}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN substr({d}, 1, 7) END)"


def _official(c: str) -> str:
    return (f"(CASE WHEN {c} = '75116' THEN {c} "
            f"WHEN regexp_matches({c}, '^750(0[1-9]|1[0-9]|20)$') THEN '751' || substr({c}, 4, 2) END)")


def _point(c: str, i: int) -> str:
    part = f"trim(string_split({c}, ',')[{i}])"
    return f"(CASE WHEN len(string_split({c}, ',')) = 2 THEN {_num(part)} END)"


CLEAN_SALES_SQL = f"""
SELECT id_mutation, date_mutation, nature_mutation, v AS valeur_fonciere, adresse_numero,
  adresse_nom_voie, code_postal, code_commune, nom_commune, type_local, a AS surface_reelle_bati,
  {_integral(_cnum('nombre_pieces_principales'))} AS nombre_pieces_principales,
  {_cnum('surface_terrain')} AS surface_terrain, {_cnum('longitude')} AS longitude,
  {_cnum('latitude')} AS latitude, {_file_year('source_file')} AS annee, v / a AS prix_m2,
  code_postal AS code_arrondissement
FROM (SELECT *, {_cnum('valeur_fonciere')} AS v, {_cnum('surface_reelle_bati')} AS a FROM mutation_lines) t
WHERE nature_mutation = 'Vente' AND type_local IN ('Appartement', 'Maison') AND v > 0 AND a > 0
  AND v / a BETWEEN 1000 AND 50000
"""

CLEAN_RENT_SQL = f"""
SELECT * FROM (
SELECT {_integral(_cnum('annee'))} AS annee, {_integral(_cnum('id_zone'))} AS id_zone,
  {_integral(_cnum('id_quartier'))} AS id_quartier, nom_quartier,
  {_integral(_cnum('piece'))} AS nombre_pieces, epoque, meuble_txt AS type_location,
  {_cnum('ref')} AS loyer_reference_m2, {_cnum('max')} AS loyer_max_m2, {_cnum('min')} AS loyer_min_m2,
  ville, {_integral(_cnum('code_grand_quartier'), 'BIGINT')} AS code_quartier,
  {_point('geo_point_2d', 1)} AS latitude, {_point('geo_point_2d', 2)} AS longitude
FROM rent_caps WHERE lower(ville) = 'paris') t
WHERE annee IS NOT NULL AND loyer_reference_m2 IS NOT NULL AND loyer_max_m2 IS NOT NULL
  AND loyer_min_m2 IS NOT NULL AND loyer_reference_m2 > 0 AND loyer_reference_m2 < 100
ORDER BY annee NULLS LAST, id_zone NULLS LAST, id_quartier NULLS LAST
"""

CLEAN_SOCIAL_SQL = f"""
SELECT * FROM (
SELECT id_livraison AS id_programme, adresse_programme AS adresse, code_postal, ville,
  {_integral(_num('annee'))} AS annee, {_integral(_num('nb_logmt_total'))} AS nb_logements_total,
  {_integral(_num('nb_plai'))} AS nb_logements_plai, {_integral(_num('nb_plus'))} AS nb_logements_plus,
  {_integral(_num('nb_pluscd'))} AS nb_logements_pluscd, {_integral(_num('nb_pls'))} AS nb_logements_pls,
  mode_real AS mode_realisation, arrdt AS arrondissement, nature_programme,
  substr(code_postal, 1, 5) AS code_arrondissement,
  {_point('geo_point_2d', 1)} AS latitude, {_point('geo_point_2d', 2)} AS longitude
FROM social_programmes WHERE starts_with(code_postal, '75')) t
WHERE annee IS NOT NULL AND nb_logements_total IS NOT NULL
ORDER BY annee NULLS LAST, code_arrondissement NULLS LAST
"""

CLEAN_POPULATION_SQL = f"""
SELECT * FROM (
SELECT com_arm_code AS code_arrondissement, com_arm_name AS nom_arrondissement,
  {_integral(_num('com_arm_pop_mun'), 'BIGINT')} AS population, {_integral(_num('geo_year'))} AS annee
FROM commune_population WHERE starts_with(com_arm_code, '751')) t
WHERE population IS NOT NULL AND annee IS NOT NULL
ORDER BY annee NULLS LAST, code_arrondissement NULLS LAST
"""

CLEAN_INCOME_SQL = f"""
SELECT * FROM (
SELECT IRIS AS code_iris, {_cnum('DEC_MED21')} AS revenu_median, {_cnum('DEC_TP6021')} AS taux_pauvrete,
  substr(IRIS, 1, 5) AS code_arrondissement, CAST(2021 AS INTEGER) AS annee
FROM iris_income WHERE starts_with(IRIS, '751')) t
WHERE revenu_median IS NOT NULL
"""

_SALES = f"({CLEAN_SALES_SQL})"
_RENT = f"({CLEAN_RENT_SQL})"
_SOCIAL_DISTINCT = f"(SELECT DISTINCT * FROM ({CLEAN_SOCIAL_SQL}))"
_POP = f"({CLEAN_POPULATION_SQL})"
_INCOME = f"({CLEAN_INCOME_SQL})"

SALES_PRICE_M2_BY_DISTRICT_YEAR_SQL = f"""
SELECT code_arrondissement, annee, count(*) AS lines, median(prix_m2) AS median_prix_m2,
  avg(prix_m2) AS mean_prix_m2, min(prix_m2) AS min_prix_m2, max(prix_m2) AS max_prix_m2
FROM {_SALES} s GROUP BY ALL
"""

SALES_MONTHLY_VOLUME_SQL = f"""
SELECT month, sum(lines)::BIGINT AS lines, count(*) AS sales, sum(v) AS total_value FROM (
  SELECT {_month('date_mutation')} AS month, id_mutation, count(*) AS lines, max(valeur_fonciere) AS v
  FROM {_SALES} s GROUP BY ALL) t GROUP BY month
"""

SALES_MUTATION_SUMMARY_SQL = f"""
SELECT id_mutation, min(date_mutation) AS date_mutation, min(code_postal) AS code_postal,
  count(*) AS lines, count(*) FILTER (WHERE type_local IN ('Appartement', 'Maison')) AS home_lines,
  max({_cnum('valeur_fonciere')}) AS price,
  sum(CASE WHEN type_local IN ('Appartement', 'Maison') THEN {_cnum('surface_reelle_bati')} END) AS home_area,
  CASE WHEN max({_cnum('valeur_fonciere')}) > 0
        AND sum(CASE WHEN type_local IN ('Appartement', 'Maison') THEN {_cnum('surface_reelle_bati')} END) > 0
       THEN max({_cnum('valeur_fonciere')})
            / sum(CASE WHEN type_local IN ('Appartement', 'Maison') THEN {_cnum('surface_reelle_bati')} END)
  END AS price_m2
FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM mutation_lines WHERE nature_mutation = 'Vente') t
GROUP BY id_mutation
"""

SALES_PRICE_BAND_HISTOGRAM_SQL = f"""
SELECT code_arrondissement, annee, CAST(1000 * floor(prix_m2 / 1000) AS INTEGER) AS band_start,
  count(*) AS lines FROM {_SALES} s GROUP BY ALL
"""

SALES_ROOMS_MIX_BY_DISTRICT_SQL = f"""
SELECT code_arrondissement, annee, nombre_pieces_principales, count(*) AS lines,
  count(*) / sum(count(*)) OVER (PARTITION BY code_arrondissement, annee) AS share
FROM {_SALES} s WHERE type_local = 'Appartement' GROUP BY code_arrondissement, annee, nombre_pieces_principales
"""

SALES_TOP_STREETS_PRICE_M2_SQL = f"""
SELECT code_arrondissement, rank, adresse_nom_voie, lines, median_prix_m2 FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY code_arrondissement
      ORDER BY median_prix_m2 DESC, adresse_nom_voie COLLATE "binary" ASC) AS INTEGER) AS rank
  FROM (SELECT code_arrondissement, adresse_nom_voie, count(*) AS lines, median(prix_m2) AS median_prix_m2
        FROM {_SALES} s WHERE code_arrondissement IS NOT NULL AND adresse_nom_voie IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 5) g) r
WHERE rank <= 10
"""

SALES_ROLLING_PRICE_INDEX_SQL = f"""
WITH b AS (SELECT code_arrondissement, {_month('date_mutation')} AS month, prix_m2 FROM {_SALES} s
           WHERE code_arrondissement IS NOT NULL),
m AS (SELECT DISTINCT code_arrondissement, month FROM b WHERE month IS NOT NULL)
SELECT m.code_arrondissement, m.month, count(*) AS lines_12m, median(b.prix_m2) AS median_prix_m2_12m
FROM m JOIN b ON b.code_arrondissement = m.code_arrondissement AND b.month IS NOT NULL
  AND b.month <= m.month
  AND b.month > strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m')
GROUP BY ALL
"""

SALES_REPEAT_PARCEL_SALES_SQL = f"""
WITH k AS (
  SELECT id_parcelle, id_mutation, date_mutation, {_cnum('valeur_fonciere')} AS v
  FROM mutation_lines
  WHERE nature_mutation = 'Vente' AND type_local IN ('Appartement', 'Maison')
    AND {_cnum('valeur_fonciere')} > 0 AND {_cnum('surface_reelle_bati')} > 0
    AND {_cnum('valeur_fonciere')} / {_cnum('surface_reelle_bati')} BETWEEN 1000 AND 50000
    AND id_parcelle IS NOT NULL),
e AS (SELECT id_parcelle, id_mutation, min(date_mutation) AS d, max(v) AS p FROM k GROUP BY ALL),
o AS (SELECT *, lag(id_mutation) OVER w AS pm, lag(d) OVER w AS pd, lag(p) OVER w AS pp FROM e
      WINDOW w AS (PARTITION BY id_parcelle ORDER BY d COLLATE "binary", id_mutation COLLATE "binary"))
SELECT id_parcelle, pm AS previous_mutation, id_mutation AS next_mutation, pd AS previous_date,
  d AS next_date, pp AS previous_price, p AS next_price, p / pp - 1 AS price_change
FROM o WHERE pm IS NOT NULL
"""

DISTRICT_CODE_CROSSWALK_SQL = """
SELECT code_postal, code_commune, count(*) AS lines,
  count(*) / sum(count(*)) OVER (PARTITION BY code_postal) AS share_of_postal
FROM mutation_lines WHERE code_postal IS NOT NULL AND code_commune IS NOT NULL GROUP BY code_postal, code_commune
"""

SALES_LATE_DATED_LINES_SQL = f"""
SELECT source_file, id_mutation, date_mutation, file_year, date_year, count(*) AS lines FROM (
  SELECT source_file, id_mutation, date_mutation, {_file_year('source_file')} AS file_year,
    CASE WHEN regexp_matches(date_mutation, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
         THEN CAST(substr(date_mutation, 1, 4) AS INTEGER) END AS date_year
  FROM mutation_lines) t
WHERE date_year IS NOT NULL AND date_year IS DISTINCT FROM file_year GROUP BY ALL
"""

SALES_EXACT_DUPLICATES_SQL = """
SELECT *, count(*) AS copies FROM mutation_lines GROUP BY ALL HAVING count(*) > 1
"""

QUARANTINE_REJECTED_SALES_SQL = f"""
SELECT * FROM (SELECT *, CASE
  WHEN coalesce(nature_mutation = 'Vente', false) = false THEN 'not_sale'
  WHEN coalesce(type_local IN ('Appartement', 'Maison'), false) = false THEN 'not_home'
  WHEN {_cnum('valeur_fonciere')} IS NULL OR {_cnum('surface_reelle_bati')} IS NULL THEN 'missing_value'
  WHEN {_cnum('valeur_fonciere')} <= 0 OR {_cnum('surface_reelle_bati')} <= 0 THEN 'not_positive'
  WHEN NOT ({_cnum('valeur_fonciere')} / {_cnum('surface_reelle_bati')} BETWEEN 1000 AND 50000)
    THEN 'price_m2_out_of_range' END AS reason FROM mutation_lines) t
WHERE reason IS NOT NULL
"""

QUARANTINE_REJECTED_RENT_SQL = f"""
SELECT * FROM (SELECT *, CASE
  WHEN coalesce(lower(ville) = 'paris', false) = false THEN 'not_city'
  WHEN {_integral(_cnum('annee'))} IS NULL OR {_cnum('ref')} IS NULL OR {_cnum('max')} IS NULL
    OR {_cnum('min')} IS NULL THEN 'missing_value'
  WHEN {_cnum('ref')} <= 0 OR {_cnum('ref')} >= 100 THEN 'ref_out_of_range' END AS reason
FROM rent_caps) t WHERE reason IS NOT NULL
"""

RENT_BY_ZONE_SUMMARY_SQL = f"""
SELECT annee, id_zone, count(*) AS rows, count(DISTINCT id_quartier) AS quartiers,
  avg(loyer_reference_m2) AS mean_ref, min(loyer_reference_m2) AS min_ref, max(loyer_reference_m2) AS max_ref
FROM {_RENT} r GROUP BY ALL
"""

RENT_CAPS_BY_CITY_SUMMARY_SQL = f"""
SELECT city, year, count(*) AS rows, count(DISTINCT id_quartier) AS quartiers, count(ref) AS valid_refs,
  avg(ref) AS mean_ref, min(ref) AS min_ref, max(ref) AS max_ref FROM (
  SELECT lower(trim(ville)) AS city, {_integral(_cnum('annee'))} AS year, id_quartier,
    CASE WHEN {_cnum('ref')} > 0 AND {_cnum('ref')} < 100 THEN {_cnum('ref')} END AS ref
  FROM rent_caps) t GROUP BY ALL
"""

RENT_LATEST_CAPS_SQL = f"""
SELECT id_quartier, nombre_pieces, epoque, type_location, annee, loyer_reference_m2, loyer_max_m2,
  loyer_min_m2 FROM (
  SELECT *, row_number() OVER (PARTITION BY id_quartier, nombre_pieces, epoque, type_location
    ORDER BY annee DESC, loyer_reference_m2 DESC, loyer_max_m2 DESC, loyer_min_m2 DESC) AS rn
  FROM {_RENT} r) t WHERE rn = 1
"""

RENT_YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH y AS (SELECT id_quartier, nombre_pieces, epoque, type_location, annee, avg(loyer_reference_m2) AS ref
           FROM {_RENT} r GROUP BY ALL)
SELECT a.id_quartier, a.nombre_pieces, a.epoque, a.type_location, a.annee, b.ref AS ref_previous, a.ref,
  a.ref / b.ref - 1 AS change
FROM y a JOIN y b ON a.id_quartier IS NOT DISTINCT FROM b.id_quartier
  AND a.nombre_pieces IS NOT DISTINCT FROM b.nombre_pieces AND a.epoque IS NOT DISTINCT FROM b.epoque
  AND a.type_location IS NOT DISTINCT FROM b.type_location AND b.annee = a.annee - 1
"""

RENT_FURNISHED_PREMIUM_SQL = f"""
SELECT *, ref_furnished / ref_unfurnished - 1 AS premium FROM (
  SELECT annee, id_quartier, nombre_pieces, epoque,
    avg(loyer_reference_m2) FILTER (WHERE type_location = 'meublé') AS ref_furnished,
    avg(loyer_reference_m2) FILTER (WHERE type_location = 'non meublé') AS ref_unfurnished
  FROM {_RENT} r GROUP BY ALL) t
WHERE ref_furnished IS NOT NULL AND ref_unfurnished IS NOT NULL
"""

RENT_CAP_CONSISTENCY_CHECK_SQL = f"""
SELECT * FROM (SELECT *, {_cnum('min')} AS lo, {_cnum('ref')} AS ref_value, {_cnum('max')} AS hi
               FROM rent_caps) t
WHERE lo IS NOT NULL AND ref_value IS NOT NULL AND hi IS NOT NULL AND NOT (lo <= ref_value AND ref_value <= hi)
"""

RENT_DUPLICATE_KEYS_SQL = """
SELECT annee, id_quartier, piece, epoque, meuble_txt, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM rent_caps GROUP BY ALL) t
GROUP BY annee, id_quartier, piece, epoque, meuble_txt HAVING sum(n) >= 2
"""

SOCIAL_UNITS_BY_DISTRICT_YEAR_SQL = f"""
SELECT code_arrondissement, annee, count(*) AS programmes,
  coalesce(sum(nb_logements_total), 0)::BIGINT AS total, coalesce(sum(nb_logements_plai), 0)::BIGINT AS plai,
  coalesce(sum(nb_logements_plus), 0)::BIGINT AS plus, coalesce(sum(nb_logements_pluscd), 0)::BIGINT AS pluscd,
  coalesce(sum(nb_logements_pls), 0)::BIGINT AS pls
FROM {_SOCIAL_DISTINCT} s GROUP BY ALL
"""

SOCIAL_UNITS_CUMULATIVE_SQL = f"""
SELECT code_arrondissement, annee, units,
  sum(units) OVER (PARTITION BY code_arrondissement ORDER BY annee)::BIGINT AS cumulative_units
FROM (SELECT code_arrondissement, annee, coalesce(sum(nb_logements_total), 0)::BIGINT AS units
      FROM {_SOCIAL_DISTINCT} s GROUP BY ALL) t
"""

SOCIAL_UNITS_BY_DEPARTMENT_SQL = f"""
SELECT department, year, count(*) AS programmes, coalesce(sum(total), 0)::BIGINT AS units,
  count(*) FILTER (WHERE total IS NULL) AS missing_totals FROM (
  SELECT CASE WHEN regexp_matches(code_postal, '^\\d{{2}}') THEN substr(code_postal, 1, 2) END AS department,
    {_integral(_num('annee'))} AS year, {_integral(_num('nb_logmt_total'))} AS total
  FROM (SELECT DISTINCT * FROM social_programmes) d) t GROUP BY ALL
"""

_POP_BY_CODE_YEAR = f"(SELECT code_arrondissement, annee, max(population) AS population FROM {_POP} p GROUP BY ALL)"

POPULATION_YEAR_CHANGE_SQL = f"""
SELECT a.code_arrondissement, a.annee, b.population AS population_previous, a.population,
  a.population - b.population AS change, a.population / b.population - 1 AS change_ratio
FROM {_POP_BY_CODE_YEAR} a JOIN {_POP_BY_CODE_YEAR} b
  ON a.code_arrondissement = b.code_arrondissement AND b.annee = a.annee - 1
"""

POPULATION_SHARE_OF_CITY_SQL = f"""
SELECT code_arrondissement, annee, population,
  (sum(population) OVER (PARTITION BY annee))::BIGINT AS city_population,
  population / sum(population) OVER (PARTITION BY annee) AS share
FROM {_POP_BY_CODE_YEAR} p
"""

POPULATION_BY_DEPARTMENT_SQL = f"""
SELECT department, year, count(DISTINCT com_arm_code) AS communes, sum(population)::BIGINT AS population
FROM (SELECT dep_code AS department, {_integral(_num('geo_year'))} AS year, com_arm_code,
        {_integral(_num('com_arm_pop_mun'), 'BIGINT')} AS population
      FROM (SELECT DISTINCT * FROM commune_population) d
      WHERE com_arm_code IS NOT NULL AND NOT starts_with(com_arm_code, '751')) t
WHERE population IS NOT NULL AND year IS NOT NULL GROUP BY ALL
"""

INCOME_BY_DISTRICT_SQL = f"""
SELECT code_arrondissement, count(*) AS zones, median(revenu_median) AS median_of_medians,
  avg(revenu_median) AS mean_income, min(revenu_median) AS min_income, max(revenu_median) AS max_income,
  avg(taux_pauvrete) AS mean_poverty, count(taux_pauvrete) AS zones_with_poverty
FROM {_INCOME} i GROUP BY ALL
"""

INCOME_ZONE_RANK_IN_DISTRICT_SQL = f"""
SELECT code_iris, code_arrondissement, revenu_median,
  CAST(row_number() OVER (PARTITION BY code_arrondissement ORDER BY revenu_median DESC, code_iris) AS INTEGER) AS rank,
  count(*) OVER (PARTITION BY code_arrondissement) AS zones_in_district,
  revenu_median / max(revenu_median) OVER (PARTITION BY code_arrondissement) AS income_share_of_top
FROM {_INCOME} i
"""

SOCIAL_UNITS_PER_1000_RESIDENTS_SQL = f"""
WITH u AS (SELECT {_official('code_arrondissement')} AS code_arrondissement, annee,
             sum(nb_logements_total) AS units FROM {_SOCIAL_DISTINCT} s
           WHERE {_official('code_arrondissement')} IS NOT NULL GROUP BY ALL)
SELECT p.code_arrondissement, p.annee, p.population, coalesce(u.units, 0)::BIGINT AS units,
  1000.0 * coalesce(u.units, 0) / p.population AS per_1000
FROM {_POP_BY_CODE_YEAR} p LEFT JOIN u USING (code_arrondissement, annee)
"""

PRICE_TO_INCOME_RATIO_SQL = f"""
WITH s AS (SELECT {_official('code_arrondissement')} AS code_arrondissement, count(*) AS sales_lines,
             median(prix_m2) AS median_prix_m2 FROM {_SALES} x
           WHERE annee = 2021 AND {_official('code_arrondissement')} IS NOT NULL GROUP BY 1),
i AS (SELECT code_arrondissement, count(*) AS zones, median(revenu_median) AS median_income
      FROM {_INCOME} y GROUP BY 1)
SELECT code_arrondissement, sales_lines, median_prix_m2, zones, median_income,
  median_prix_m2 / median_income AS ratio FROM s JOIN i USING (code_arrondissement)
"""

DISTRICT_PROFILE_SQL = f"""
WITH s AS (SELECT {_official('code_arrondissement')} AS code_arrondissement, annee, count(*) AS sales_lines,
             median(prix_m2) AS median_prix_m2 FROM {_SALES} x
           WHERE {_official('code_arrondissement')} IS NOT NULL GROUP BY 1, 2),
u AS (SELECT {_official('code_arrondissement')} AS code_arrondissement, annee,
        sum(nb_logements_total) AS units FROM {_SOCIAL_DISTINCT} y
      WHERE {_official('code_arrondissement')} IS NOT NULL GROUP BY 1, 2),
i AS (SELECT code_arrondissement, median(revenu_median) AS median_income FROM {_INCOME} z GROUP BY 1)
SELECT s.code_arrondissement, s.annee, s.sales_lines, s.median_prix_m2, p.population,
  coalesce(u.units, 0)::BIGINT AS social_units, i.median_income
FROM s LEFT JOIN {_POP_BY_CODE_YEAR} p USING (code_arrondissement, annee)
  LEFT JOIN u USING (code_arrondissement, annee) LEFT JOIN i USING (code_arrondissement)
"""

SALES_NEAR_SOCIAL_PROGRAMMES_SQL = f"""
WITH p AS (SELECT DISTINCT id_programme, latitude, longitude FROM {_SOCIAL_DISTINCT} a
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
s AS (SELECT latitude, longitude, prix_m2 FROM {_SALES} b WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT p.id_programme, s.prix_m2,
        2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
          pow(sin(radians(s.latitude - p.latitude) / 2), 2)
          + cos(radians(p.latitude)) * cos(radians(s.latitude))
            * pow(sin(radians(s.longitude - p.longitude) / 2), 2))))) AS dist
      FROM p JOIN s ON abs(s.latitude - p.latitude) < 0.01 AND abs(s.longitude - p.longitude) < 0.02)
SELECT p.id_programme, p.latitude, p.longitude, count(d.prix_m2) AS sales_lines_300m,
  median(d.prix_m2) AS median_prix_m2_300m
FROM p LEFT JOIN d ON d.id_programme = p.id_programme AND d.dist <= 300 GROUP BY ALL
"""

PROFILE_SALES_FILES_SQL = """
SELECT f.file_path, regexp_extract(f.file_path, '([^/]*)$', 1) AS file_name, f.header AS columns,
  coalesce(c.n, 0)::BIGINT AS line_count
FROM landing_files f LEFT JOIN (SELECT source_file, count(*) AS n FROM mutation_lines GROUP BY 1) c
  ON c.source_file = f.file_path
WHERE f.dataset = 'dvf'
"""

NUMBER_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, "
    f"count({(_cnum if comma else _num)(c)}) AS parsed, "
    f"count({c}) - count({(_cnum if comma else _num)(c)}) AS unparseable FROM {t}"
    for t, cols in [
        ("mutation_lines", [(c, True) for c in ("valeur_fonciere", "surface_reelle_bati",
                                                "nombre_pieces_principales", "surface_terrain",
                                                "longitude", "latitude")]),
        ("rent_caps", [(c, True) for c in ("annee", "id_zone", "id_quartier", "piece", "ref", "max",
                                           "min", "code_grand_quartier")]),
        ("social_programmes", [(c, False) for c in ("annee", "nb_logmt_total", "nb_plai", "nb_plus",
                                                    "nb_pluscd", "nb_pls")]),
        ("commune_population", [(c, False) for c in ("com_arm_pop_mun", "geo_year")]),
        ("iris_income", [(c, True) for c in ("DEC_MED21", "DEC_TP6021")]),
    ]
    for c, comma in cols
)

_LANDED_SALES = f"""
SELECT * EXCLUDE (source_file),
  TRY_CAST(NULLIF(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\\d+)\\.csv\\.gz$', 1), '')
           AS INTEGER) AS annee
FROM mutation_lines
"""

LAND_SALES_FILES_SQL = _LANDED_SALES
LAND_SALES_NEW_FILES_SQL = _LANDED_SALES
LAND_RENT_EXPORT_SQL = "SELECT * FROM rent_caps"
LAND_SOCIAL_EXPORT_SQL = "SELECT * FROM social_programmes"
LAND_POPULATION_EXPORT_SQL = "SELECT * FROM commune_population"
LAND_BOUNDARY_DOCUMENTS_SQL = """
SELECT doc_id, layer, fetched_at, body AS document FROM boundary_docs WHERE json_valid(body)
"""
LAND_ALL_DATASETS_SQL = """
SELECT 'dvf' AS dataset, count(*) AS landed_rows, CAST(0 AS BIGINT) AS rejected, true AS ok FROM mutation_lines
UNION ALL SELECT 'loyers', count(*), 0, true FROM rent_caps
UNION ALL SELECT 'logements_sociaux', count(*), 0, true FROM social_programmes
UNION ALL SELECT 'population', count(*), 0, true FROM commune_population
UNION ALL SELECT 'arrondissements', count(*) FILTER (WHERE json_valid(body)),
  count(*) FILTER (WHERE NOT json_valid(body)), true FROM boundary_docs
"""

RESUME_CLEAN_SALES_AFTER_STOP_SQL = CLEAN_SALES_SQL
EXPORT_SILVER_SALES_PARQUET_SQL = CLEAN_SALES_SQL
CLEAN_SALES_STREAM_SQL = CLEAN_SALES_SQL

SALES_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM mutation_lines"

SALES_DAILY_COUNTS_STREAM_SQL = f"""
SELECT code_arrondissement, date_mutation, count(*) AS lines, count(DISTINCT id_mutation) AS sales
FROM {_SALES} s GROUP BY ALL
"""

UPSERT_SALES_BY_MUTATION_SQL = """
WITH r AS (SELECT m.*, l.landed_at FROM mutation_lines m
           LEFT JOIN landing_files l ON l.file_path = m.source_file),
w AS (SELECT DISTINCT id_mutation, source_file, dense_rank() OVER (PARTITION BY id_mutation
        ORDER BY landed_at DESC NULLS LAST, source_file COLLATE "binary" DESC) AS rk FROM r)
SELECT r.* FROM r JOIN w USING (id_mutation, source_file) WHERE w.rk = 1
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH e AS (SELECT ['id_mutation', 'date_mutation', 'numero_disposition', 'nature_mutation',
  'valeur_fonciere', 'adresse_numero', 'adresse_suffixe', 'adresse_nom_voie', 'adresse_code_voie',
  'code_postal', 'code_commune', 'nom_commune', 'code_departement', 'id_parcelle', 'nombre_lots',
  'lot1_numero', 'lot1_surface_carrez', 'type_local', 'code_type_local', 'surface_reelle_bati',
  'nombre_pieces_principales', 'code_nature_culture', 'surface_terrain', 'longitude', 'latitude'] AS exp)
SELECT file_path,
  CASE WHEN header IS NOT NULL THEN list_filter(exp, lambda x: NOT list_contains(header, x)) END AS missing_columns,
  CASE WHEN header IS NOT NULL THEN list_filter(header, lambda x: NOT list_contains(exp, x)) END AS extra_columns,
  CASE WHEN header IS NOT NULL THEN list_filter(header, lambda x: list_contains(exp, x))
                                  = list_filter(exp, lambda x: list_contains(header, x)) END AS same_order
FROM landing_files, e WHERE dataset = 'dvf'
"""

RENT_YIELD_BY_DISTRICT_SQL = f"""
WITH r AS (SELECT substr(CAST(code_quartier AS VARCHAR), 1, 5) AS code_arrondissement, annee,
             count(*) AS rent_rows, avg(loyer_reference_m2) AS mean_ref_rent_m2 FROM {_RENT} x
           WHERE regexp_matches(CAST(code_quartier AS VARCHAR), '^751(0[1-9]|1[0-9]|20)\\d{{2}}$') GROUP BY 1, 2),
s AS (SELECT {_official('code_arrondissement')} AS code_arrondissement, annee, count(*) AS sales_lines,
        median(prix_m2) AS median_prix_m2 FROM {_SALES} y
      WHERE {_official('code_arrondissement')} IS NOT NULL GROUP BY 1, 2)
SELECT code_arrondissement, annee, rent_rows, mean_ref_rent_m2, sales_lines, median_prix_m2,
  mean_ref_rent_m2 * 12.0 / median_prix_m2 AS gross_yield
FROM r JOIN s USING (code_arrondissement, annee)
"""


def _raw_columns():
    from logis.schemas import (
        INCOME_RAW_COLUMNS,
        POPULATION_RAW_COLUMNS,
        RENT_RAW_COLUMNS,
        SALES_LINE_COLUMNS,
        SOCIAL_RAW_COLUMNS,
    )
    return [("mutation_lines", SALES_LINE_COLUMNS), ("rent_caps", RENT_RAW_COLUMNS),
            ("social_programmes", SOCIAL_RAW_COLUMNS), ("commune_population", POPULATION_RAW_COLUMNS),
            ("iris_income", INCOME_RAW_COLUMNS)]


# Unicode white space (the White_Space property), spelled out because RE2's \s is ASCII only.
_WHITE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"])

NULL_TOKEN_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE \"{c}\" IN ({_TOKENS})) AS token_count, "
    f"count(*) FILTER (WHERE length(\"{c}\") > 0 AND regexp_matches(\"{c}\", '^{_WHITE}+$')) AS blank_count "
    f"FROM {t}"
    for t, cols in _raw_columns() for c in cols
)

INFER_CSV_TYPES_SQL = "SELECT table_name, column_name, CASE WHEN present = 0 THEN 'double' " \
    "WHEN missing = 0 AND bad_int = 0 THEN 'bigint' WHEN bad_dec = 0 THEN 'double' ELSE 'string' END " \
    "AS inferred_type, missing AS missing_count FROM (" + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL OR \"{c}\" = '') AS missing, "
        f"count(*) FILTER (WHERE \"{c}\" <> '') AS present, "
        f"count(*) FILTER (WHERE \"{c}\" <> '' AND NOT regexp_matches(\"{c}\", '^[+-]?\\d+$')) AS bad_int, "
        f"count(*) FILTER (WHERE \"{c}\" <> '' AND NOT regexp_matches(\"{c}\", "
        f"'^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')) AS bad_dec "
        f"FROM {t}"
        for t, cols in _raw_columns()[1:3] for c in cols
    ) + ") x"

_SOURCED_SALES = "(" + CLEAN_SALES_SQL.replace("SELECT id_mutation", "SELECT source_file, id_parcelle, adresse_code_voie, id_mutation", 1) + ")"

SILVER_SALES_VERSIONS_SQL = f"""
WITH f AS (SELECT source_file, CAST(row_number() OVER (ORDER BY landed_at NULLS FIRST, source_file) AS INTEGER) AS version
  FROM (SELECT DISTINCT source_file FROM mutation_lines) s LEFT JOIN landing_files ON file_path = source_file),
held AS (SELECT DISTINCT id_mutation, version FROM mutation_lines JOIN f USING (source_file)),
live AS (SELECT f.version AS k, id_mutation, max(held.version) AS version FROM f JOIN held ON held.version <= f.version GROUP BY ALL),
clean AS (SELECT version, s.id_mutation, CAST(s AS VARCHAR) AS line
  FROM (SELECT * EXCLUDE (source_file, id_parcelle, adresse_code_voie), source_file AS src FROM {_SOURCED_SALES} c) t
  JOIN f ON f.source_file = t.src, LATERAL (SELECT t.* EXCLUDE (src)) s),
sizes AS (SELECT k, line, count(*) AS n FROM live JOIN clean USING (id_mutation, version) GROUP BY ALL),
steps AS (SELECT k, line, sum(n) AS n FROM (SELECT * FROM sizes UNION ALL SELECT k + 1, line, -n FROM sizes) u GROUP BY ALL)
SELECT source_file, version, CAST((SELECT coalesce(sum(n), 0) FROM sizes WHERE k = version) AS BIGINT) AS silver_rows,
  CAST((SELECT coalesce(sum(n), 0) FROM steps WHERE k = version AND n > 0) AS BIGINT) AS rows_added,
  CAST((SELECT coalesce(-sum(n), 0) FROM steps WHERE k = version AND n < 0) AS BIGINT) AS rows_removed
FROM f
"""

COMPLETE_SALE_POINTS_SQL = f"""
WITH lent AS (SELECT * FROM (SELECT DISTINCT id_mutation, id_parcelle, code_commune, adresse_code_voie,
  {_cnum('longitude')} AS x, {_cnum('latitude')} AS y FROM mutation_lines) t WHERE x IS NOT NULL AND y IS NOT NULL),
parcel AS (SELECT id_parcelle, median(x) AS px, median(y) AS py FROM (SELECT DISTINCT id_parcelle, id_mutation, x, y FROM lent) t
  GROUP BY ALL),
street AS (SELECT code_commune, adresse_code_voie, median(x) AS sx, median(y) AS sy
  FROM (SELECT DISTINCT code_commune, adresse_code_voie, id_mutation, x, y FROM lent) t GROUP BY ALL)
SELECT id_mutation, id_parcelle, CASE WHEN own THEN longitude ELSE coalesce(px, sx) END AS longitude,
  CASE WHEN own THEN latitude ELSE coalesce(py, sy) END AS latitude,
  CASE WHEN own THEN 'own' WHEN px IS NOT NULL THEN 'parcel' WHEN sx IS NOT NULL THEN 'street' END AS point_source
FROM (SELECT *, longitude IS NOT NULL AND latitude IS NOT NULL AS own FROM {_SOURCED_SALES} c) s
LEFT JOIN parcel USING (id_parcelle) LEFT JOIN street USING (code_commune, adresse_code_voie)
"""

EXPORT_PRICE_GRID_SQL = f"""
WITH RECURSIVE points AS (SELECT id_mutation, longitude AS lon, latitude AS lat, prix_m2 FROM {_SALES} s
  WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90),
split AS (SELECT 0 AS level, id_mutation, lon, lat, prix_m2, 1000 AS around FROM points
  UNION ALL SELECT * FROM (SELECT level + 1 AS level, id_mutation, lon, lat, prix_m2,
    len(list_distinct(list(id_mutation) OVER (PARTITION BY level, floor(lon * 2 ** level), floor(lat * 2 ** level)))) AS around
    FROM split WHERE level < 12) t WHERE around > 100),
cells AS (SELECT level, CAST(floor(lon * 2 ** level) AS INTEGER) AS x, CAST(floor(lat * 2 ** level) AS INTEGER) AS y,
  count(*) AS lines, count(DISTINCT id_mutation) AS sales, median(prix_m2) AS median_prix_m2 FROM split GROUP BY ALL)
SELECT * FROM cells WHERE level = 12 OR sales <= 100
"""


def _street(x: str) -> str:
    return f"trim(regexp_replace(upper(strip_accents({x})), '[\\s\\x{{A0}}]+', ' ', 'g'))"


def _address_part(i: int) -> str:
    return f"regexp_extract(adresse, '^([0-9]+)(?:-([0-9]+))?[\\s\\x{{A0}},]+([^/]*)', {i})"


SOCIAL_PROGRAMME_SALES_SQL = f"""
WITH programmes AS (SELECT *, TRY_CAST(p[1] AS DOUBLE) AS low, coalesce(TRY_CAST(NULLIF(p[2], '') AS DOUBLE), low) AS high,
  {_street('p[3]')} AS street FROM (SELECT id_programme, annee, nb_logements_total, {_official('code_arrondissement')} AS district,
    [{', '.join(_address_part(i) for i in (1, 2, 3))}] AS p FROM {_SOCIAL_DISTINCT} s) t),
sold AS (SELECT DISTINCT id_mutation, {_cnum('adresse_numero')} AS number, {_street('adresse_nom_voie')} AS street,
  {_official('code_postal')} AS district FROM mutation_lines WHERE nature_mutation = 'Vente'),
facts AS (SELECT id_mutation, min(date_mutation) AS date_mutation, max({_cnum('valeur_fonciere')}) AS price
  FROM mutation_lines WHERE nature_mutation = 'Vente' GROUP BY ALL)
SELECT DISTINCT id_programme, id_mutation, annee, date_mutation, price,
  CASE WHEN nb_logements_total > 0 THEN price / nb_logements_total END AS price_per_dwelling
FROM programmes JOIN sold USING (street, district) JOIN facts USING (id_mutation)
WHERE street <> '' AND number BETWEEN low AND high
"""
