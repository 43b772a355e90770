"""Insults and vulgar words by language, lower-cased.

The lists hold inflected forms. ``ORDINARY`` names those that are no insults in most texts, such as
"trash" or French "ordures"; they only count beside others. Words that are ordinary ones in another of the languages, such
as German "dick" or French "con", are left out, so that a text's language need not be known.
"""

from __future__ import annotations

INSULTS = {
    "en": """
        arsehole arseholes asshole assholes bastard bastards bitch bitches bitchy bollocks bullshit clown clowns cocksucker
        cocksuckers cretin cretins crybaby cunt cunts despicable dickhead dickheads dimwit dimwits
        dipshit dipshits disgusting douche douchebag douchebags dumb dumbass dumbasses dumbest dumbfuck dunce faggot faggots
        fuck fucked fucker fuckers fucking fuckwit halfwit halfwits hillbilly idiot idiotic idiots ignoramus imbecile imbeciles
        jackass jackasses jerk jerks kike kikes knobhead loser losers lowlife lowlifes lunatic lunatics moron moronic morons
        motherfucker motherfuckers motherfucking nigger niggers nincompoop nitwit nitwits numbskull numbskulls nutjob
        pathetic pervert perverts pisshead prick pricks repulsive retarded scum scumbag scumbags shit shithead
        shitheads shithole shitty sicko simpleton simpletons skank slut sluts slutty spineless stupid stupidest stupidity
        subhuman trash tosser tossers twat twats twerp vermin wanker wankers weirdo weirdos whore whores wimp wimps worthless
        wretch""",
    "de": """
        abschaum armleuchter arsch arschgeige arschloch arschlöcher bescheuert bescheuerte bescheuerter blöd blöde blöder
        blödmann blödmänner deppen drecksack dreckskerl dreckssau drecksau dumm dumme dummer dummes
        dummkopf dummköpfe dämlich dämliche dämlicher ekelhaft ekelhafte ekelhafter erbärmlich erbärmliche erbärmlicher fick
        ficken ficker fickt fotze fotzen gesindel hackfresse hirnlos hirnlose hirnloser hohlkopf hure huren hurensohn
        hurensöhne idioten idiotin idiotisch idiotische kanake kanaken kotzbrocken lusche miststück mistkerl missgeburt
        nichtsnutz nutte nutten pisser saftsack scheiss scheisse scheiß scheiße scheißkerl schlampe schlampen schwachkopf
        schwachköpfe schwachsinnig schwachsinnige schwuchtel schwuchteln schweinehund spast spasti spasten trottel untermensch
        verblödet verfickt verfickte verpiss vollidiot vollidioten vollpfosten vollspast wichser widerlich widerliche
        widerlicher wertlos wertlose wertloser zicke""",
    "fr": """
        abruti abrutie abrutis andouille bâtard bâtarde bâtards bordel bouffon bouffonne bouffons bougnoule bougnoules branleur
        branleurs connard connards connasse connasses conne connerie conneries couillon couillons crétin crétine
        crétins débile débiles dégueulasse dégueulasses enculé enculée enculés enfoiré enfoirée enfoirés foutre gouine
        idiote idiotes imbécile imbéciles lopette merde merdes merdeux merdique minable minables niquer nique ordure ordures
        pédé pédés pétasse pétasses pitoyable pitoyables pouffiasse poufiasse putain pute putes racaille raclure salaud salauds
        salope salopes saloperie salopard salopards stupide stupides tapette tocard tocards trouduc youpin youpins""",
    "es": """
        asqueroso asquerosa asquerosos asquerosas bastardo bastarda bastardos boludo boluda boludos cabrón cabrona cabrones
        capullo chingada chingado cretino cretina cretinos culero culeros despreciable escoria estúpida estúpidas estúpido
        estúpidos estupidez gilipollas gilipollez hijoputa hijueputa idiotas imbécil imbéciles joder
        jodido jodida malnacido malnacida malparido malparida mamón maricón maricones marica maricas mierda mierdas mongólico
        patético patética payaso payasa payasos pelotudo pelotuda pendejo pendeja pendejos perdedor perdedora perdedores
        pinche puta putas puto putos ramera retrasado retrasada sinvergüenza soplapollas subnormal subnormales sudaca sudacas
        tarado tarada tonta tontas tonto tontos zorra zorras""",
}
WORDS = tuple(sorted({word for words in INSULTS.values() for word in words.split()}))
ORDINARY = frozenset("""
    clown clowns despicable disgusting dumb hillbilly jerk jerks loser losers lunatic lunatics pathetic prick pricks repulsive
    skank spineless trash twerp vermin weirdo weirdos wimp wimps worthless wretch
    abschaum dumm dumme dummer dummes ekelhaft ekelhafte ekelhafter erbärmlich erbärmliche erbärmlicher gesindel lusche
    trottel widerlich widerliche widerlicher wertlos wertlose wertloser zicke
    andouille bordel bouffon bouffonne bouffons débile débiles minable minables ordure ordures pitoyable pitoyables stupide
    stupides tapette
    asqueroso asquerosa asquerosos asquerosas capullo despreciable escoria patético patética payaso payasa payasos perdedor
    perdedora perdedores pinche ramera retrasado retrasada tarado tonta tontas tonto tontos zorra zorras""".split())
