WITH
    facts AS (
        SELECT
            typed.*,
            @to_date(approved_date) AS approved,
            @is_missing(latitude) OR @is_missing(longitude) AS lacks_coordinates,
            @to_place(longitude, latitude) IS NOT NULL AS is_swapped,
            area.postcode AS area_postcode,
            @label(area.borough) AS area_borough
        FROM @each_violation AS typed
        JOIN (SELECT DISTINCT violation_id, approved_date, latitude, longitude FROM violations) USING (violation_id)
        LEFT JOIN postcode_areas AS area ON area.postcode = typed.postcode
    ),
    verdicts AS (
        SELECT
            violation_id,
            inspection_date IS NULL AS no_inspection_date,
            approved < inspection_date OR status_date < inspection_date AS date_order,
            lacks_coordinates AS missing_coordinates,
            is_swapped AS swapped_coordinates,
            place IS NULL AND NOT lacks_coordinates AND NOT is_swapped AS bad_coordinates,
            area_postcode IS NULL AS unknown_postcode,
            borough <> area_borough AS wrong_borough,
            (open_code = 1 AND severity IN (0, 1)) OR (open_code = 0 AND severity > 1) AS status_conflict
        FROM facts
    )
SELECT violation_id, rule FROM verdicts UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (violation_id)))) WHERE broken
