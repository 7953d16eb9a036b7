WITH tidy AS (
    SELECT seq, id_epigrafe,
           desc_epigrafe.replace('ï»¿', '').replace('Â', '').replace('â€', '').replace('Ã', '').upper()
               AS description,
           coalesce(id_epigrafe IN ('6311', '5610', '5630', '5520'), false) AS by_code
    FROM activities
)
SELECT seq, id_epigrafe, description,
       by_code OR regexp_matches(
           coalesce(description, ''),
           'BAR|CAFÉ|CAFETERIA|RESTAURANTE|COMIDA RAPIDA|PIZZERIA|TABERNA|PUB|CERVECERIA|BODEGA|TERRAZA|'
               || 'COCTELES|GASTROBAR|TAPAS') AS es_hosteleria,
       by_code OR regexp_matches(
           coalesce(description, ''),
           '(^|[^\pL\pN])(BAR|CAFÉ|CAFETERIA|RESTAURANTE|COMIDA RAPIDA|PIZZERIA|TABERNA|PUB|CERVECERIA|'
               || 'BODEGA|TERRAZA|COCTELES|GASTROBAR|TAPAS)($|[^\pL\pN])') AS whole_word
FROM tidy
