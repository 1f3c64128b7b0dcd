SELECT unnest(range(1, 13))::INT AS mois, unnest([
    'janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août', 'septembre', 'octobre', 'novembre',
    'décembre'
]) AS mois_nom
