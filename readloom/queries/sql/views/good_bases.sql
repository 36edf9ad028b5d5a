SELECT *, pow(10, -quality / 10) AS error FROM comparable_bases WHERE is_passing
