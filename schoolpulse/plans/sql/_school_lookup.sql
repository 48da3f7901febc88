-- Live app schools (greatest id per global id) with country codes and zone:
-- by ISO3, else by lower-cased trimmed country name, else UTC.
SELECT s.global_school_id AS school_id_global,
       trim(s.external_id) AS school_id_govt,
       s.name AS school_name,
       s.country_id,
       c.code AS iso2_code,
       c.iso3_format AS iso3_code,
       c.name AS country_name,
       s.admin_1_name,
       s.admin_2_name,
       coalesce((SELECT min(z.timezone) FROM country_zones z WHERE z.iso3 = c.iso3_format),
                (SELECT min(z.timezone) FROM country_zones z
                  WHERE lower(trim(z.country)) = lower(trim(c.name))),
                'UTC') AS timezone
FROM (SELECT * FROM schools
      WHERE deleted IS NULL AND global_school_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY global_school_id ORDER BY id DESC) = 1) s
LEFT JOIN countries c ON c.id = s.country_id
