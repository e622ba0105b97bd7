WITH RECURSIVE
    cells AS (
        SELECT @cell_of(place, 256) AS cell, count(*) AS victims FROM @each_victim WHERE place IS NOT NULL GROUP BY 1
    ),
    hot AS MATERIALIZED (SELECT * FROM cells WHERE victims > (SELECT avg(victims) FROM cells)),
    reach AS (
        SELECT cell, victims, cell AS other, victims AS other_victims FROM hot
        UNION
        SELECT reach.cell, reach.victims, hot.cell, hot.victims
        FROM reach JOIN hot
            ON hot.cell.cell_row BETWEEN other.cell_row - 1 AND other.cell_row + 1
            AND hot.cell.cell_col BETWEEN other.cell_col - 1 AND other.cell_col + 1
    )
SELECT
    cell.cell_row,
    cell.cell_col,
    victims,
    min(other).cell_row AS hotspot_row,
    min(other).cell_col AS hotspot_col,
    count(*) AS hotspot_cells,
    CAST(sum(other_victims) AS BIGINT) AS hotspot_victims
FROM reach
GROUP BY cell, victims
