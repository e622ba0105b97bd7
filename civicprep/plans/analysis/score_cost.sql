-- The share of its points that a figure costs an area.
if($1 = 0, 0, $1 / ($1 + avg($1) OVER ()))
