-- The lowest value of each business class; 5e-324 is the smallest number above zero.
SELECT scale, lowest::DOUBLE AS lowest, label
FROM (VALUES
    ('rating', 9.0, 'Masterpiece'),
    ('rating', 8.5, 'Excellent'),
    ('rating', 8.0, 'Very Good'),
    ('rating', 7.5, 'Good'),
    ('takings', 1000, 'Blockbuster'),
    ('takings', 500, 'Major Hit'),
    ('takings', 100, 'Hit'),
    ('takings', 5e-324, 'Modest'),
    ('awards', 5, 'Oscar Winner (5+)'),
    ('awards', 3, 'Oscar Winner (3-4)'),
    ('awards', 1, 'Oscar Winner (1-2)'),
    ('runtime', 180, 'Epic (3+ hours)'),
    ('runtime', 150, 'Long (2.5-3 hours)'),
    ('runtime', 120, 'Standard (2-2.5 hours)'),
    ('runtime', 90, 'Short (1.5-2 hours)'),
    ('runtime', 1, 'Very Short (<1.5 hours)')
) AS bounds (scale, lowest, label)
