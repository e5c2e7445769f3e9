"""Column lists, renames and output schemas of the raw (bronze) and clean (silver) tables."""

from __future__ import annotations

# Raw sales register columns, in the order of a full yearly file (after ``source_file``).
SALES_RAW_COLUMNS = [
    "id_mutation", "date_mutation", "numero_disposition", "nature_mutation", "valeur_fonciere",
    "adresse_numero", "adresse_suffixe", "adresse_nom_voie", "adresse_code_voie", "code_postal",
    "code_commune", "nom_commune", "code_departement", "id_parcelle", "nombre_lots",
    "lot1_numero", "lot1_surface_carrez", "type_local", "code_type_local", "surface_reelle_bati",
    "nombre_pieces_principales", "code_nature_culture", "surface_terrain", "longitude",
    "latitude",
]
SALES_LINE_COLUMNS = ["source_file", *SALES_RAW_COLUMNS]

# The sales columns the cleaning job keeps from each file.
SALES_KEPT_COLUMNS = [
    "id_mutation", "date_mutation", "nature_mutation", "valeur_fonciere", "adresse_numero",
    "adresse_nom_voie", "code_postal", "code_commune", "nom_commune", "type_local",
    "surface_reelle_bati", "nombre_pieces_principales", "surface_terrain", "longitude",
    "latitude",
]

SILVER_SALES_SCHEMA = (
    "id_mutation string, date_mutation string, nature_mutation string, valeur_fonciere double, "
    "adresse_numero string, adresse_nom_voie string, code_postal string, code_commune string, "
    "nom_commune string, type_local string, surface_reelle_bati double, "
    "nombre_pieces_principales int, surface_terrain double, longitude double, latitude double, "
    "annee int, prix_m2 double, code_arrondissement string"
)

RENT_RAW_COLUMNS = [
    "annee", "id_zone", "id_quartier", "nom_quartier", "piece", "epoque", "meuble_txt", "ref",
    "max", "min", "ville", "code_grand_quartier", "geo_shape", "geo_point_2d",
]

SOCIAL_RAW_COLUMNS = [
    "id_livraison", "adresse_programme", "code_postal", "ville", "annee", "nb_logmt_total",
    "nb_plai", "nb_plus", "nb_pluscd", "nb_pls", "mode_real", "arrdt", "nature_programme", "bs",
    "geo_point_2d",
]

POPULATION_RAW_COLUMNS = [
    "geo_year", "reg_code", "reg_name", "dep_code", "dep_name", "com_arm_code", "com_arm_name",
    "com_arm_pop_mun", "com_arm_pop_cap", "com_arm_pop_tot",
]

INCOME_RAW_COLUMNS = [
    "IRIS", "DEC_PIMP21", "DEC_TP6021", "DEC_INCERT21", "DEC_Q121", "DEC_MED21", "DEC_Q321",
    "DEC_EQ21", "DEC_D121", "DEC_D221", "DEC_D321", "DEC_D421", "DEC_D621", "DEC_D721",
    "DEC_D821", "DEC_D921", "DEC_RD21", "DEC_S80S2021", "DEC_GI21",
]
